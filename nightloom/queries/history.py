"""Reports on the run history and the manifest."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.analytics.durations import flag_slow_tasks
from nightloom.operators import history
from nightloom.queries.common import NOW
from nightloom.sources.inputs import Inputs

# 2024-03-01 00:00 local time. The duration model is trained on tasks that started before this cutoff.
MARCH_FIRST_EPOCH = 1709231400


def last_successful_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of the latest job that successfully loaded each data object."""
    return history.get_last_success(Inputs(spark, data_dir).table("run_history"))


LAST_SUCCESSFUL_LOAD_SQL = """
    SELECT data_object, max(etl_job_start_epoch) AS last_success_epoch FROM run_history
    WHERE etl_task = 'load' AND data_object_task_status = 'success' GROUP BY data_object
"""


def resolve_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current extract cursor for each manifest entry and how it was derived."""
    inputs = Inputs(spark, data_dir)
    cursors = history.resolve_cursors(
        inputs.table("feed_manifest"), inputs.table("run_history"), NOW
    )
    return cursors.select("data_object", "last_success_epoch", "cursor_epoch", "basis")


RESOLVE_CURSORS_SQL = f"""
    SELECT data_object, last_success_epoch,
           CASE basis WHEN 'full' THEN 1420050600 WHEN 'configured' THEN configured
                      WHEN 'history' THEN last_success_epoch - 10 ELSE 1420050590 END AS cursor_epoch, basis
    FROM (SELECT *,
                 if(regexp_full_match(start_epoch, '[0-9]+'), try_cast(start_epoch AS BIGINT), NULL) AS configured,
                 CASE WHEN etl_mode = 'FULL' THEN 'full'
                      WHEN configured BETWEEN 1 AND {NOW} - 1 THEN 'configured'
                      WHEN last_success_epoch IS NULL THEN 'floor' ELSE 'history' END AS basis
          FROM feed_manifest LEFT JOIN ({LAST_SUCCESSFUL_LOAD_SQL}) USING (data_object))
"""


def stage_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status of each run and stage, listing the data objects that failed."""
    return history.summarize_runs(Inputs(spark, data_dir).table("run_history"))


STAGE_STATUS_ROLLUP_SQL = """
    SELECT job_id, etl_task, count(*) AS task_count, count(*) FILTER (failed) AS failed_count,
           if(bool_or(failed), 'failed', 'success') AS stage_status,
           coalesce(string_agg(DISTINCT data_object, ',' ORDER BY data_object) FILTER (failed), '') AS failed_objects,
           if(bool_or(bool_or(failed)) OVER (PARTITION BY job_id), 'failed', 'success') AS job_status
    FROM (SELECT *, data_object_task_status LIKE '%failed%' AS failed FROM run_history)
    GROUP BY job_id, etl_task
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time and number of failed runs since each data object's last successful load."""
    inputs = Inputs(spark, data_dir)
    return history.compute_feed_freshness(
        inputs.table("feed_manifest"), inputs.table("run_history"), NOW
    )


FEED_FRESHNESS_SQL = f"""
    SELECT data_object, last_success_epoch, {NOW} - last_success_epoch AS age_seconds,
           (SELECT count(DISTINCT job_id) FROM run_history h
            WHERE h.data_object = m.data_object AND etl_task = 'load' AND data_object_task_status LIKE '%failed%'
              AND coalesce(etl_job_start_epoch > last_success_epoch, true)) AS failed_runs_since,
           coalesce(run_flag = 'RUN', false) AND coalesce({NOW} - last_success_epoch > 86400, true) AS is_stale
    FROM feed_manifest m LEFT JOIN ({LAST_SUCCESSFUL_LOAD_SQL}) USING (data_object)
"""


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict task durations from March 1 onward with a model trained on earlier tasks, and flag slow tasks."""
    return flag_slow_tasks(
        Inputs(spark, data_dir).table("run_history"), trained_until=MARCH_FIRST_EPOCH
    )
