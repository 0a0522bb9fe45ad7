"""Shared DataFrame helpers for corpus operators: document keys, word splitting and size-aware joins."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from nightloom.folders import materialize_measured

# Documents are keyed by id and text hash. The hash distinguishes rows with null or duplicate ids.
DOC_KEY_COLUMNS = ("doc_id", "text_key")

# Regex character class body matching all ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

BROADCAST_BYTES = 64 << 20


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def text_key(column: str | Column = "text") -> Column:
    """Compute the text hash used in ``DOC_KEY_COLUMNS``."""
    return F.hash(text_or_empty(column))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY_COLUMNS`` and ``text``."""
    return docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_or_empty().alias("text"),
    )


def doc_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe join condition between documents and results keyed by ``DOC_KEY_COLUMNS``."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        text_key(docs["text"]) == results["text_key"]
    )


def normalized_words(text: str | Column) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    lowered = translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return F.filter(split(lowered, f"[{SEPARATORS}]+"), lambda word: word != "")


def gram_hash(words: str | Column) -> Column:
    """Hash an array of words the same way as :func:`rolling_ngram_hashes`."""
    return aggregate(
        words, lit(0).cast("long"), lambda acc, word: xxhash64(acc, xxhash64(word))
    )


def rolling_ngram_hashes(docs: DataFrame, lengths: Collection[int]) -> DataFrame:
    """Return one row per word ``position`` and n-gram length, with the ``gram_hash`` of the n-gram starting there.

    A document with no words still has position 0. Every row references its document's ``words``, which is
    free within a single whole-stage codegen stage; drop that column before a shuffle.
    """
    tokenized = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, normalized_words("text").alias("words")
    )
    hashed = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    ngrams = hashed.withColumn(
        "position", expr("explode(sequence(0, greatest(size(words) - 1, 0)))")
    )
    state = lit(0).cast("long")
    for length in range(1, max(lengths) + 1):
        state = xxhash64(state, get("hashes", col("position") + (length - 1)))
        if length in lengths:
            ngrams = ngrams.withColumn(f"hash_{length}", state)
            state = col(f"hash_{length}")
    hashes = [col(f"hash_{length}") for length in sorted(lengths)]
    hash_col = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    return ngrams.select(
        *DOC_KEY_COLUMNS, "words", "position", hash_col.alias("gram_hash")
    )


def match_ngrams(ngrams: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join :func:`rolling_ngram_hashes` to a lookup (``gram_hash``, ``gram``, ``hit``) and verify the words match.

    Returns ``DOC_KEY_COLUMNS``, ``n_words``, ``position`` and ``hit``. Position 0 is always returned, with a
    null ``hit`` if unmatched, so that a single scan covers every document.
    """
    words_match = expr(
        "gram IS NOT NULL AND slice(words, position + 1, size(gram)) = gram"
    )
    matches = ngrams.join(lookup, "gram_hash", "left").filter(
        (col("position") == 0) | words_match
    )
    hit = when(words_match, col("hit"))
    return matches.select(
        *DOC_KEY_COLUMNS,
        size("words").cast("long").alias("n_words"),
        "position",
        hit.alias("hit"),
    )


def materialize_lookup(
    df: DataFrame, path: str, row_bytes: int | Column = 64
) -> DataFrame:
    """Materialize a lookup table for a join with the corpus, and broadcast it if it fits in ``BROADCAST_BYTES``.

    Larger tables fall back to a shuffle join, with the same result.
    """
    lookup, metrics = materialize_measured(
        df, path, [F.sum(lit(row_bytes)).alias("bytes")]
    )
    return broadcast(lookup) if (metrics["bytes"] or 0) <= BROADCAST_BYTES else lookup
