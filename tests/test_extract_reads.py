"""Tests that extracts limit version log scans and that pruning does not change the results. All data is synthetic."""

from datetime import date
from itertools import product
from uuid import uuid4

import pytest

from nightloom.clock import FULL_LOAD_FLOOR, run_start_epoch
from nightloom.operators.changes import AnyAgeFilter, ChangeFilter
from nightloom.operators.versions import get_state_as_of
from nightloom.sources.inputs import Inputs
from nightloom.sources.relational import RelationalSource, VersionLog
from tests.support.compare import assert_rows_equal

FIRST, SECOND, THIRD = NIGHTS = [date(2024, 3, day) for day in (1, 2, 3)]
VERSION_LOG_SCHEMA = "k BIGINT, extract_date DATE, at BIGINT"
# Must exceed the Parquet reader's batch size, since it decodes a whole batch to return a single row.
ROWS_PER_EXTRACT = 10_000


@pytest.fixture
def log(spark, frame, tmp_path) -> Inputs:
    """Write one file of new keys per run date, timestamped at the run start. Only key 0 has a null timestamp."""
    for index, run_date in enumerate(NIGHTS):
        keys = range(index * ROWS_PER_EXTRACT, (index + 1) * ROWS_PER_EXTRACT)
        df = frame(
            VERSION_LOG_SCHEMA,
            *[
                (key, run_date, run_start_epoch(run_date) if key else None)
                for key in keys
            ],
        )
        df.coalesce(1).write.parquet(str(tmp_path / "log.parquet"), mode="append")
    return Inputs(spark, str(tmp_path))


def count_extracted_and_scanned_rows(
    inputs: Inputs, cursor: int, **options
) -> tuple[int, int]:
    """Return the extract's row count and the number of rows its Spark jobs scanned from files."""
    source = RelationalSource(
        VersionLog("log", "k"),
        VERSION_LOG_SCHEMA,
        ChangeFilter(("at",), "s", **options),
        as_csv=False,
    )
    sc = inputs.spark.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = source.extract(inputs, cursor, landing="").collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return len(rows), sum(
        status_store.lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_initial_load_scans_its_extract_date_once(log):
    assert count_extracted_and_scanned_rows(log.on(FIRST), FULL_LOAD_FLOOR) == (
        ROWS_PER_EXTRACT - 1,
        ROWS_PER_EXTRACT,
    )


def test_full_reload_scans_log_less_than_three_times(log):
    extracted, scanned = count_extracted_and_scanned_rows(log, FULL_LOAD_FLOOR)
    assert extracted == 3 * ROWS_PER_EXTRACT - 1 and scanned < 9 * ROWS_PER_EXTRACT


def test_incremental_load_without_late_rows_scans_its_extract_date_once(log):
    assert count_extracted_and_scanned_rows(log.on(THIRD), run_start_epoch(SECOND)) == (
        ROWS_PER_EXTRACT,
        ROWS_PER_EXTRACT,
    )


@pytest.mark.parametrize("night", [FIRST, THIRD, None])
def test_filtered_state_keeps_nulls_and_duplicates_and_drops_superseded_rows(
    frame, night
):
    log_df = frame(
        VERSION_LOG_SCHEMA,
        *[
            (0, None, 1),
            (1, SECOND, 1),
            (1, SECOND, 1),
            (2, FIRST, 1),
            (2, SECOND, None),
            (3, FIRST, 1),
        ],
        *[
            (3, THIRD, 2),
            (3, THIRD, 2),
            (None, FIRST, 1),
            (None, THIRD, 2),
            (4, SECOND, 1),
            (4, THIRD, 0),
        ],
    )
    state_rows = get_state_as_of(log_df, "k", night).collect()
    for min_ts, is_any_age in product((1, 2, 3), (False, True)):

        def filter_rows(df, min_ts=min_ts):
            return df.filter(f"at >= {min_ts}")

        expected = [
            tuple(row) for row in state_rows if row.at is not None and row.at >= min_ts
        ]
        assert_rows_equal(
            get_state_as_of(
                log_df,
                "k",
                night,
                AnyAgeFilter(filter_rows) if is_any_age else filter_rows,
            ),
            expected,
        )


def test_extracts_null_timestamp_rows_without_rescanning_full_history(log):
    extracted, scanned = count_extracted_and_scanned_rows(
        log.on(THIRD), run_start_epoch(SECOND), or_null="at"
    )
    # Two extract dates contain matching rows, and all three are scanned for their keys.
    assert extracted == ROWS_PER_EXTRACT + 1 and scanned < 6 * ROWS_PER_EXTRACT
