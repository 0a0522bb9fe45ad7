"""Detect and remove benchmark contamination in training text using only DataFrame operations.

The benchmark's normalized word n-grams are broadcast as a hash table. Every document n-gram probes it
during the scan, and hash matches are verified against the actual words. Only matches are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from nightloom.folders import new_checkpoint_path, materialize
from nightloom.functions.sql import identifier
from nightloom.llm.corpus import (
    BROADCAST_BYTES,
    DOC_KEY_COLUMNS,
    gram_hash,
    doc_join_condition,
    materialize_lookup,
    normalized_words,
    rolling_ngram_hashes,
    match_ngrams,
)

# Each match is one unnormalized word with its leading separators, or the trailing text after the last word.
_WORD_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_UP_TO_WORD_END = f"[^{_WORD_CHARACTERS}]*[{_WORD_CHARACTERS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report which words of each document are covered by an n-gram from ``benchmark`` (``item_id``, ``text``).

    Text is split by :func:`nightloom.llm.corpus.normalized_words`. An item with fewer than ``window`` words
    is a single n-gram, unless it has no words. A benchmark larger than ``broadcast_bytes`` is sharded,
    and the corpus is scanned once per shard, sequentially.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``hit_words`` (sorted word indices) and
    ``items`` (matched item ids as sorted strings).

    A null text has no words. An item with a null id still matches but is not listed. Rows with the same
    id (including null) and text are deduplicated into one output row. Other columns are ignored. Empty
    input returns no rows, and an empty benchmark matches nothing.
    """
    windows = _benchmark_windows(benchmark, window)
    row_bytes = expr(
        "64 + octet_length(concat_ws('', gram, hit.items)) + 16 * (size(gram) + size(hit.items))"
    )
    total_bytes, lengths = windows.agg(
        F.sum(row_bytes), collect_set("hit.length")
    ).first()
    ngrams = rolling_ngram_hashes(docs, lengths or [window])
    n_shards = -(-(total_bytes or 1) // broadcast_bytes)

    scans = [
        match_ngrams(
            ngrams, broadcast(windows.filter(pmod("gram_hash", lit(n_shards)) == shard))
        )
        for shard in range(n_shards)
    ]
    # Materialize every scan but the last, so each finishes before the next shard is broadcast.
    materialized = [
        materialize(scan, new_checkpoint_path(docs.sparkSession, "benchmark-hits"))
        for scan in scans[:-1]
    ]
    hits = reduce(DataFrame.unionByName, materialized, scans[-1])

    report = hits.groupBy(*DOC_KEY_COLUMNS, "n_words").agg(
        collect_set(expr("sequence(position, position + hit.length - 1)")).alias(
            "hit_words"
        ),
        collect_set("hit.items").alias("items"),
    )
    return report.withColumns(
        {
            name: sort_array(array_distinct(flatten(name)))
            for name in ("hit_words", "items")
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`. Other rows, including duplicates, are unchanged."""
    hits = (
        find_contamination(docs, benchmark, window)
        .filter("size(hit_words) > 0")
        .select(*DOC_KEY_COLUMNS)
    )
    hits = materialize_lookup(
        hits, new_checkpoint_path(docs.sparkSession, "contaminated")
    )
    return docs.join(hits, doc_join_condition(docs, hits), "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their leading separators from ``text``, preserving all rows and other columns."""
    hits = (
        find_contamination(docs, benchmark, window)
        .filter("size(hit_words) > 0")
        .select(*DOC_KEY_COLUMNS, "hit_words")
    )
    hits = materialize_lookup(
        hits,
        new_checkpoint_path(docs.sparkSession, "contaminated"),
        64 + 4 * size("hit_words"),
    )
    text = when(hits["hit_words"].isNull(), docs["text"]).otherwise(
        _remove_words(docs["text"], hits["hit_words"])
    )
    columns = [
        text.alias(name) if name.lower() == "text" else docs[identifier(name)]
        for name in docs.columns
    ]
    return docs.join(hits, doc_join_condition(docs, hits), "left").select(*columns)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its hash, its length and the items that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), normalized_words("text").alias("words")
    )
    start = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
    ngrams = items.filter("size(words) > 0").withColumn("start", start)
    windows = ngrams.groupBy(F.slice("words", "start", window).alias("gram")).agg(
        collect_set("item_id").alias("items")
    )
    hit = struct(size("gram").alias("length"), sort_array("items").alias("items"))
    return windows.select(
        gram_hash("gram").alias("gram_hash"), "gram", hit.alias("hit")
    )


def _remove_words(text: Column, word_indices: Column) -> Column:
    """Remove the words at the given sorted indices from ``text``."""

    def concat_unmatched(pieces: Column) -> Column:
        prev_hits = array_prepend(word_indices, -1)
        next_hits = array_append(word_indices, size(pieces))
        unmatched = zip_with(
            prev_hits,
            next_hits,
            lambda left, right: F.slice(pieces, left + 2, right - left - 1),
        )
        return array_join(flatten(unmatched), "")

    # Wrap in a single-element array so Spark splits the text once instead of once per hit.
    return transform(
        array(regexp_extract_all(text, lit(_UP_TO_WORD_END), 0)), concat_unmatched
    )[0]
