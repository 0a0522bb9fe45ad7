"""Tests for Poisson resampling and the global shuffle."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit

from nightloom.llm.mixing import (
    MIXTURE_ORDER,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    restore_shuffle_keys,
)
from tests.llm.conftest import with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_matches_reference_for_small_and_large_means(frame):
    cases = [
        (probability, mean)
        for probability in (1e-9, 0.2, 0.5, 0.999999)
        for mean in (0.001, 1.0, 7.5, 2000.0)
    ]
    quantiles_df = frame("u DOUBLE, mean DOUBLE", *cases).select(
        poisson_quantile(col("u"), col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        quantile(*case) for case in cases
    ]


def test_poisson_sampling_matches_source_weights(frame):
    sources = ["big"] * 9000 + [None] * 1000 + ["unnamed"] * 2000
    docs_df = frame(
        SCHEMA, *[(doc_id, "abcd", source) for doc_id, source in enumerate(sources)]
    )
    rates_df = compute_sampling_rates(docs_df, {"big": 3, None: 1, "absent": 5})
    assert dict(rates_df.collect()) == {"big": 1.0, None: 3.0}
    rows = mix_sources(docs_df, rates_df).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"big": 9000, None: 3000}, rel=0.05
    )
    distinct_count = len({row.doc_id for row in rows if row.source == "big"})
    assert distinct_count / 9000 == pytest.approx(1 - math.exp(-1), abs=0.02)
    assert sum(row.source is None for row in rows[:2000]) == pytest.approx(
        500, rel=0.15
    )


def test_temperature_flattens_source_distribution(frame):
    docs_df = frame(SCHEMA, (1, "x" * 90, "a"), (2, "x" * 10, "b"), (3, None, "c"))
    assert dict(compute_sampling_rates(docs_df, epochs=2).collect()) == pytest.approx(
        {"a": 150 / 90, "b": 50 / 10}
    )


def test_shuffle_order_is_recoverable_with_edge_cases_and_repartitioning(frame):
    rows = [(doc_id, f"text {doc_id}", "a") for doc_id in range(40)]
    rows += [
        (None, "no id", "a"),
        (50, None, "a"),
        (51, "", "a"),
        (52, "long " * 200_000, "a"),
    ]
    docs_df = with_conflicting_columns(frame(SCHEMA, *rows)).withColumn(
        "copy", lit("theirs")
    )
    rates_df = compute_sampling_rates(docs_df, epochs=8)
    expected_order = mix_sources(docs_df, rates_df).select("doc_id", "copy").collect()
    assert {row.doc_id for row in expected_order} == {row[0] for row in rows}
    unnumbered_df = mix_sources(docs_df.repartition(5), rates_df, numbered=False)
    assert unnumbered_df.columns == docs_df.columns
    assert unnumbered_df.select("doc_id", "copy", "rate").collect() == [
        (row.doc_id, "theirs", "rate") for row in expected_order
    ]
    assert (
        restore_shuffle_keys(unnumbered_df)
        .orderBy(*MIXTURE_ORDER)
        .select("doc_id", "copy")
        .collect()
        == expected_order
    )
    assert mix_sources(docs_df.union(docs_df), rates_df).count() == 2 * len(
        expected_order
    )


def test_empty_input(frame):
    assert (
        mix_sources(frame(SCHEMA), compute_sampling_rates(frame(SCHEMA))).count() == 0
    )
