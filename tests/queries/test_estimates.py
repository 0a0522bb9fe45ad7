"""Test that approximate aggregates and ML results stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta
from statistics import mean, median

from nightloom.queries import analytics, history
from tests.support.clusters import assert_valid_clusters
from tests.support.compare import input_rows, run_query_on_folders
from tests.support.load_model import cursor_ms, greatest, group_by


def test_distinct_counts_are_within_five_percent(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        analytics.approx_extract_profile, spark, data_folders
    ):
        lines = input_rows(folder, "order_lines")
        assert len(rows) == 4 * len({line["extract_date"] for line in lines})
        for row in rows:
            extract_values = [
                line[row["column_name"]]
                for line in lines
                if line["extract_date"] == row["extract_date"]
            ]
            cumulative_values = [
                line[row["column_name"]]
                for line in lines
                if line["extract_date"] <= row["extract_date"]
            ]
            assert (row["row_count"], row["null_count"]) == (
                len(extract_values),
                extract_values.count(None),
            )
            for estimate, values in (
                (row["distinct_estimate"], extract_values),
                (row["cumulative_estimate"], cumulative_values),
            ):
                exact = len(set(values) - {None})
                assert abs(estimate - exact) <= max(2, 0.05 * exact)


def compute_lateness(versions):
    first_extract_date = min((row["extract_date"] for row in versions), default=None)
    modified_at_by_version = {
        (next(iter(row.values())), row["extract_date"]): greatest(
            [row["createdat"], row["updatedat"]]
        )
        for row in versions
    }
    lateness_values = [
        cursor_ms(extract_date - timedelta(days=1)) + 10_000 - modified_at
        for (_, extract_date), modified_at in modified_at_by_version.items()
        if extract_date != first_extract_date and modified_at is not None
    ]
    return [lateness for lateness in lateness_values if lateness >= 0]


def test_lateness_percentile_rank_error_is_within_one_percent(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        analytics.approx_commit_lateness, spark, data_folders
    ):
        lateness_by_table = {
            table: compute_lateness(input_rows(folder, table))
            for table in ("order_headers", "order_lines", "order_boms")
        }
        assert len(rows) == 5 * sum(map(bool, lateness_by_table.values()))
        for row in rows:
            values, estimate = lateness_by_table[row["data_object"]], row["lateness_ms"]
            assert row["late_rows"] == len(values) and estimate in values
            assert 100 * sum(value < estimate for value in values) <= (
                row["percentile"] + 1
            ) * len(values)
            assert 100 * sum(value <= estimate for value in values) >= (
                row["percentile"] - 1
            ) * len(values)


def test_reports_all_hot_keys_and_no_rare_keys(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        analytics.approx_hot_keys, spark, data_folders
    ):
        for table, column in analytics.JOIN_KEYS.items():
            counts = Counter(
                str(row[column])
                for row in input_rows(folder, table)
                if row[column] is not None
            )
            reported = {
                row["key_value"]: row
                for row in rows
                if row["key_column"] == f"{table}.{column}"
            }
            assert {
                value
                for value, count in counts.items()
                if count >= 0.01 * counts.total()
            } <= reported.keys()
            for value, row in reported.items():
                assert (
                    row["total_rows"] == counts.total()
                    and counts[value] >= 0.005 * counts.total()
                )
                assert (
                    abs(row["row_estimate"] - counts[value]) <= 0.005 * counts.total()
                )


def test_duration_model_holdout_error_is_within_ten_percent_of_median_baseline(
    spark, data_folders
):
    columns = "job_id data_object etl_task data_object_task_start_epoch data_object_task_end_epoch".split()
    for folder, _, rows in run_query_on_folders(
        history.task_duration_model, spark, data_folders
    ):
        successful_runs = [
            row
            for row in input_rows(folder, "run_history")
            if row["data_object_task_status"] == "success"
        ]
        tasks = [
            task
            for task in group_by(successful_runs, *columns)
            if None not in task and task[4] >= task[3]
        ]
        holdout_set = [
            (*task[:4], task[4] - task[3])
            for task in tasks
            if task[3] >= history.MARCH_FIRST_EPOCH
        ]
        assert sorted(tuple(row.values())[:5] for row in rows) == sorted(holdout_set)
        assert all(
            row["is_slow"] == (row["actual_seconds"] > 3 * row["predicted_seconds"])
            for row in rows
        )
        if not rows:
            continue
        training_set = [
            (task[1:3], task[4] - task[3])
            for task in tasks
            if task[3] < history.MARCH_FIRST_EPOCH
        ]
        model_errors, baseline_errors = [], []
        for row in rows:
            group_durations = [
                seconds
                for group_key, seconds in training_set
                if group_key == (row["data_object"], row["etl_task"])
            ]
            median_seconds = median(
                group_durations or [seconds for _, seconds in training_set]
            )
            log_actual = math.log1p(row["actual_seconds"])
            model_errors.append(abs(math.log1p(row["predicted_seconds"]) - log_actual))
            baseline_errors.append(abs(math.log1p(median_seconds) - log_actual))
        assert mean(model_errors) <= 1.1 * mean(baseline_errors)


def test_activity_clusters_are_compact_and_converged(spark, data_folders):
    for folder, _, rows in run_query_on_folders(
        analytics.location_activity_clusters, spark, data_folders
    ):
        points = [
            tuple((ping["geo"] or {}).get("coordinates") or ())
            for ping in input_rows(folder, "location_pings")
        ]
        complete_points = [
            point
            for point in points
            if len(point) == 2 and None not in point and point != (0, 0)
        ]
        assert_valid_clusters(
            rows,
            Counter(
                point
                for point in complete_points
                if abs(point[0]) <= 180 and abs(point[1]) <= 90
            ),
            12,
        )
