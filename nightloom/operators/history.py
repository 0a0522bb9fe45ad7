"""Build and query the run history (one row per run, object and stage), and derive load cursors from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit, sort_array, when

from nightloom.clock import CURSOR_OVERLAP_SECONDS, FULL_LOAD_FLOOR
from nightloom.functions.times import format_epoch
from nightloom.schema import as_struct

EXTRACT, TRANSFORM, LOAD = STAGES = ("extract", "transform", "load")

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
FAILED_SKIPPED = "failed-skipped"
INCORRECT_CONFIG = "incorrect-config"

HISTORY_SCHEMA = """
    job_id BIGINT, etl_job_start_epoch BIGINT, etl_job_start_ts STRING, etl_job_status STRING,
    etl_job_end_epoch BIGINT, etl_job_end_ts STRING, data_object STRING, etl_task STRING,
    data_object_task_start_epoch BIGINT, data_object_task_start_ts STRING, data_object_task_status STRING,
    data_object_task_end_epoch BIGINT, data_object_task_end_ts STRING
"""
TASK_SCHEMA = """
    data_object STRING, etl_task STRING, data_object_task_status STRING,
    data_object_task_start_epoch BIGINT, data_object_task_end_epoch BIGINT
"""

_HAS_FAILED = f"coalesce(contains(data_object_task_status, '{FAILED}'), false)"


def get_last_success(history: DataFrame) -> DataFrame:
    """Return ``last_success_epoch`` per object: the start time of the latest job that loaded it successfully."""
    successful_loads = history.filter(
        f"etl_task = '{LOAD}' AND data_object_task_status = '{SUCCESS}'"
    )
    return successful_loads.groupBy("data_object").agg(
        F.max("etl_job_start_epoch").alias("last_success_epoch")
    )


def resolve_cursors(manifest: DataFrame, history: DataFrame, now: int) -> DataFrame:
    """Add ``last_success_epoch``, ``cursor_epoch`` and the cursor's ``basis`` to every manifest row.

    The first applicable basis is used: ``full`` starts at ``FULL_LOAD_FLOOR``; ``configured`` uses
    ``start_epoch`` if it is a past time in epoch seconds; ``history`` uses the last successful load
    minus the cursor overlap; and ``floor`` is the fallback for an object that has never been loaded.
    """
    start_sql = r"try_cast(regexp_substr(start_epoch, r'\A[0-9]+\z') AS BIGINT)"
    basis_sql = f"""CASE WHEN etl_mode = 'FULL' THEN 'full'
                     WHEN {start_sql} > 0 AND {start_sql} < {now} THEN 'configured'
                     WHEN last_success_epoch IS NOT NULL THEN 'history'
                     ELSE 'floor' END"""
    cursor_sql = f"""CASE basis WHEN 'full' THEN {FULL_LOAD_FLOOR}
                            WHEN 'configured' THEN {start_sql}
                            ELSE coalesce(last_success_epoch, {FULL_LOAD_FLOOR}) - {CURSOR_OVERLAP_SECONDS} END"""
    with_last_success = manifest.join(get_last_success(history), "data_object", "left")
    return with_last_success.withColumn("basis", expr(basis_sql)).withColumn(
        "cursor_epoch", expr(cursor_sql)
    )


def next_job_id(history: DataFrame) -> int:
    """Return the maximum job id plus one, or 1 if the history is empty."""
    ((max_job_id,),) = history.agg(F.max("job_id")).collect()
    return 1 if max_job_id is None else max_job_id + 1


def build_history_rows(tasks: DataFrame, job_id: int, start_epoch: int) -> DataFrame:
    """Convert a job's tasks to history rows.

    The job's end time is the latest task end time. The job is marked as failed if any task failed.
    """
    ((end_epoch, any_failed),) = tasks.selectExpr(
        "max(data_object_task_end_epoch)", f"bool_or({_HAS_FAILED})"
    ).collect()
    job_columns = {
        "job_id": lit(job_id).cast("long"),
        "etl_job_start_epoch": lit(start_epoch).cast("long"),
        "etl_job_end_epoch": lit(end_epoch).cast("long"),
        "etl_job_status": lit(FAILED if any_failed else SUCCESS),
    }
    columns = as_struct(HISTORY_SCHEMA).names
    epoch_columns = [column for column in columns if column.endswith("_epoch")]
    timestamp_columns = {
        column.replace("_epoch", "_ts"): format_epoch(col(column))
        for column in epoch_columns
    }
    return (
        tasks.withColumns(job_columns).withColumns(timestamp_columns).select(*columns)
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Return one row per job and stage with the stage status, failed objects and derived job status."""
    stages = history.groupBy("job_id", "etl_task").agg(
        expr("count(*) AS task_count"),
        expr(f"count_if({_HAS_FAILED}) AS failed_count"),
        expr(
            f"collect_set(data_object) FILTER (WHERE {_HAS_FAILED}) AS failed_objects"
        ),
    )
    job_failed = F.max("failed_count").over(Window.partitionBy("job_id")) > 0
    return stages.select(
        "job_id",
        "etl_task",
        "task_count",
        "failed_count",
        when(col("failed_count") > 0, FAILED).otherwise(SUCCESS).alias("stage_status"),
        array_join(sort_array("failed_objects"), ",").alias("failed_objects"),
        when(job_failed, FAILED).otherwise(SUCCESS).alias("job_status"),
    )


def compute_feed_freshness(
    manifest: DataFrame, history: DataFrame, now: int, max_age: int = 86_400
) -> DataFrame:
    """Return each object's time since its last successful load, failed run count since then, and staleness flag."""
    objects = manifest.select("data_object", "run_flag").join(
        get_last_success(history), "data_object", "left"
    )
    failed_loads = history.filter(f"etl_task = '{LOAD}' AND {_HAS_FAILED}")
    failed_jobs = failed_loads.groupBy("data_object", "job_id").agg(
        F.max("etl_job_start_epoch").alias("failed_at")
    )
    failed_since_success = "failed_at IS NOT NULL AND (last_success_epoch IS NULL OR failed_at > last_success_epoch)"
    grouped = objects.join(failed_jobs, "data_object", "left").groupBy(*objects.columns)
    return grouped.agg(
        expr(f"count_if({failed_since_success}) AS failed_runs_since")
    ).selectExpr(
        "data_object",
        "last_success_epoch",
        f"{now} - last_success_epoch AS age_seconds",
        "failed_runs_since",
        f"run_flag <=> 'RUN' AND coalesce({now} - last_success_epoch > {max_age}, true) AS is_stale",
    )
