"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn
from a Poisson distribution with that mean. The draw is derived from a hash of the document, so the mixture
is deterministic regardless of input partitioning or task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    expr,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nightloom.folders import new_checkpoint_path, materialize_measured, staging_folder
from nightloom.llm.corpus import materialize_lookup, text_or_empty
from nightloom.session import create_local_df

# Sort columns that define the mixture's row order.
MIXTURE_ORDER = ("shuffle_key", "doc_id", "copy")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the sampling ``rate`` (expected copies per document) for each ``source``.

    Source size is measured in bytes of text, and the mixture is ``epochs`` times the size of the corpus. Shares
    are proportional to ``weights``, and unlisted sources are excluded. If no weights are given, shares are
    proportional to ``size ** (1 / temperature)``, which reduces the imbalance between large and small sources.

    A null source is treated like any other. A source with no text has rate 0, and its share is redistributed.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs must not be negative"
        )
    spark = docs.sparkSession
    source_sizes = (
        docs.groupBy("source")
        .agg(F.sum(octet_length(text_or_empty())).alias("size"))
        .filter("size > 0")
    )
    if weights is None:
        targets = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_local_df(
            spark,
            zip(weights, map(float, weights.values())),
            "named STRING, weight DOUBLE",
        )
        targets = source_sizes.join(weights_df, expr("source <=> named"), "left")
    with staging_folder(spark, "source-sizes") as staging_dir:
        sum_exprs = [F.sum(name).alias(name) for name in ("size", "weight")]
        targets, totals = materialize_measured(
            targets, f"{staging_dir}/targets", sum_exprs
        )
        bytes_per_weight = (
            epochs * totals["size"] / totals["weight"] if totals["weight"] else 0.0
        )
        rates = targets.select(
            "source", (col("weight") * bytes_per_weight / col("size")).alias("rate")
        )
        row_bytes = 64 + octet_length(text_or_empty("source"))
        return materialize_lookup(
            rates.filter("rate > 0"), new_checkpoint_path(spark, "rates"), row_bytes
        )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Resample rows at the rates from :func:`compute_sampling_rates` and shuffle the result.

    Returns the input columns sorted by ``MIXTURE_ORDER``. If ``numbered`` is true, the zero-based ``copy`` index
    and ``shuffle_key`` are appended, replacing any input columns with those names.

    Null text is treated as empty, and those rows are sampled at their source's rate. Rows with the same id
    (including null) and text get the same random draw. Empty input produces empty output.
    """
    hashed_rows = docs.select(
        struct("*").alias("row"), _sampling_hash(seed).alias("draw")
    )
    rows_with_rates = hashed_rows.join(
        rates, col("row.source").eqNullSafe(rates["source"])
    )
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    copies = _replicate(
        rows_with_rates.select(
            "row", "draw", poisson_quantile(uniform, col("rate")).alias("copies")
        )
    )
    added_columns = ["copy", "shuffle_key"] if numbered else []
    input_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return copies.orderBy("shuffle_key", "row.doc_id", "copy").select(
        *input_columns, *added_columns
    )


def restore_shuffle_keys(mixture: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``copy`` and ``shuffle_key`` for a mixture that was stored without them.

    Tables are unordered, so downstream jobs use this to recover ``MIXTURE_ORDER``. Returns ``doc_id``, ``text``,
    ``copy`` and ``shuffle_key`` for every input row.
    """
    copy_counts = mixture.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return _replicate(copy_counts.withColumn("draw", _sampling_hash(seed))).select(
        "doc_id", "text", "copy", "shuffle_key"
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Probability masses are computed in log space, because P(X = 0) underflows for means above about 700.
    """

    def build_state(count: Column, log_mass: Column, previous_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            log_mass.alias("log_mass"),
            (previous_cdf + exp(log_mass)).alias("total"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_mass"] + log(mean / count), acc["total"]
        )
        return when(acc["total"] > uniform, acc).otherwise(next_state)

    # The tail probability beyond ten standard deviations is below the resolution of a 53-bit draw.
    counts = sequence(lit(1).cast("long"), ceil(mean + 10 * sqrt(mean) + 20))
    return aggregate(
        counts,
        build_state(lit(0).cast("long"), -mean, lit(0.0)),
        update_state,
        lambda acc: acc["count"],
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"), text_or_empty())


def _replicate(copy_counts: DataFrame) -> DataFrame:
    copies = copy_counts.withColumn(
        "copy", expr("explode(if(copies > 0, sequence(0L, copies - 1), NULL))")
    )
    return copies.withColumn("shuffle_key", xxhash64("draw", "copy"))
