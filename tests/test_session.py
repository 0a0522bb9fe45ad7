"""Tests for session defaults and parallel job execution."""

import pytest

from nightloom.queries.sinks import sink_append
from nightloom.session import (
    RUNTIME_DEFAULTS,
    run_in_parallel,
    get_scoped_session,
    apply_runtime_defaults,
)
from tests.support.compare import settings


def test_runtime_defaults_preserve_user_config(spark):
    with settings(spark, {"spark.sql.codegen.maxFields": "77"}):
        assert (
            apply_runtime_defaults(spark).conf.get("spark.sql.codegen.maxFields")
            == "77"
        )


def test_query_does_not_modify_session_config(spark, data_folders):
    session = spark.newSession()
    original_conf = session.conf.getAll
    sink_append(session, str(data_folders[0]))
    assert (
        session.conf.getAll == original_conf
        and not RUNTIME_DEFAULTS.keys() & original_conf.keys()
    )


def test_scoped_session_inherits_parent_config_and_isolates_overrides(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {timezone_key: "Asia/Kolkata", partitions_key: "5"}):
        scoped_session = get_scoped_session(spark, {partitions_key: "3"})
        assert (
            scoped_session.conf.get(timezone_key),
            scoped_session.conf.get(partitions_key),
        ) == ("Asia/Kolkata", "3")
        assert spark.conf.get(partitions_key) == "5"


def test_run_in_parallel_preserves_order_and_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        results = run_in_parallel(
            spark,
            lambda item: (item, sc.getLocalProperty("spark.scheduler.pool")),
            range(20),
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(item, "nightly") for item in range(20)]


def test_run_in_parallel_raises_only_after_remaining_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda item: results.append(1 / item), [0, 1, 2], parallelism=1
        )
    assert results == [1, 0.5]
