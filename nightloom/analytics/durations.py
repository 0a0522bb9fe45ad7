"""How long tasks usually take, and which ones ran slow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from nightloom.operators.history import SUCCESS

_TASK_TYPE_COLUMNS = ["data_object", "etl_task"]


def get_successful_tasks(history: DataFrame) -> DataFrame:
    """The distinct successful tasks with usable times: their ``start_epoch`` and ``actual_seconds``."""
    tasks = history.filter(f"data_object_task_status = '{SUCCESS}'").selectExpr(
        "job_id",
        *_TASK_TYPE_COLUMNS,
        "data_object_task_start_epoch AS start_epoch",
        "try_subtract(data_object_task_end_epoch, data_object_task_start_epoch) AS actual_seconds",
    )
    return tasks.dropna().filter("actual_seconds >= 0").distinct()


def predict_durations(training: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``: the training median of the task's object and stage, or else of all tasks.

    Durations have a long tail, and the median is what minimises absolute error on a log scale. It is
    exact, and is taken over counts per duration, so no task holds a whole group.
    """
    counts = training.groupBy(*_TASK_TYPE_COLUMNS, "actual_seconds").count()
    median = expr("percentile(actual_seconds, 0.5, count) AS median")
    predicted = coalesce("median", counts.agg(median).scalar(), lit(0.0))
    known = tasks.join(
        counts.groupBy(*_TASK_TYPE_COLUMNS).agg(median), _TASK_TYPE_COLUMNS, "left"
    )
    return known.select(*tasks.columns, predicted.alias("predicted_seconds"))


def flag_slow_tasks(
    history: DataFrame, trained_until: int, factor: float = 3.0
) -> DataFrame:
    """Predict the tasks from an epoch second on by the earlier ones, and flag those over ``factor`` times that."""
    tasks = get_successful_tasks(history)
    training = tasks.filter(f"start_epoch < {trained_until}")
    later = tasks.filter(f"start_epoch >= {trained_until}")
    is_slow = col("actual_seconds") > col("predicted_seconds") * factor
    return predict_durations(training, later).withColumn("is_slow", is_slow)
