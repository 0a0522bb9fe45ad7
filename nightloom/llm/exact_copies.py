"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages, each grouping by both the full text and its digest: within
each input partition, then per salted digest, then across a digest's salts. Only hot keys have more
than one salt, so nearly every text is shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from nightloom.folders import new_checkpoint_path, materialize
from nightloom.llm.corpus import text_or_empty

# Maximum number of salted digests, which bounds the broadcast. Any other digest has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
# Maximum number of salts per digest, which bounds its list of per-salt winners.
_MAX_SALTS = 65_536


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def group_exact_duplicates(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    rows_per_salt: int = 256,
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    Different texts are never merged, even on a ``digest`` collision; ``rows_per_salt`` affects only performance.

    Null text is treated as empty, and null ids sort lowest. Exactly one row per group is ``kept``,
    even if its id is duplicated. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        digest(text_or_empty()).alias("digest"),
    )
    groups = materialize(
        _salted_groups(texts, rows_per_salt),
        new_checkpoint_path(docs.sparkSession, "exact-copies"),
    )

    unsalted = groups.filter("text IS NULL").selectExpr(
        "digest", "members", "winner AS keep_id", "size", "true AS won"
    )
    salted = groups.filter("text IS NOT NULL")
    merged = (
        salted.select("group", "digest", "members")
        .join(_merge_salted_groups(salted), "group")
        .drop("group")
    )
    members = unsalted.unionByName(merged).select(
        "*", posexplode("members").alias("place", "member")
    )
    return members.selectExpr(
        "member.doc_id",
        "keep_id",
        "size AS group_size",
        "won AND place = 0 AS kept",
        "digest",
    )


def _salted_groups(texts: DataFrame, rows_per_salt: int) -> DataFrame:
    """Aggregate by text and salt, with members sorted by descending id. Only salted groups retain their text.

    The salt is derived from the partition id, so duplicates are combined map-side before the shuffle.
    """
    hot_keys = texts.groupBy("digest").count().filter(col("count") > rows_per_salt)
    hot_keys = hot_keys.orderBy(desc("count"), "digest").limit(_MAX_HOT_KEYS)
    salts = hot_keys.select(
        "digest",
        least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS)).alias("salts"),
    )
    salted = texts.join(broadcast(salts), "digest", "left")
    salted = salted.withColumn("salt", spark_partition_id() % col("salts"))
    groups = salted.groupBy("digest", "salt", "text").agg(
        sort_array(collect_list(struct("doc_id")), asc=False).alias("members"),
        F.max("doc_id").alias("winner"),
        count("*").alias("size"),
    )
    text = when(col("salt").isNotNull(), col("text"))
    return groups.withColumns(
        {"text": text, "group": monotonically_increasing_id()}
    ).drop("salt")


def _merge_salted_groups(salted: DataFrame) -> DataFrame:
    """Return each salted group's ``keep_id`` and size across all salts, and whether it contains the kept row."""
    totals = salted.groupBy("digest", "text").agg(
        F.max(struct("winner", "group")).alias("best"),
        F.sum("size").alias("size"),
        collect_list("group").alias("groups"),
    )
    exploded = totals.withColumn("group", explode("groups"))
    return exploded.selectExpr(
        "`group`", "best.winner AS keep_id", "size", "`group` = best.`group` AS won"
    )
