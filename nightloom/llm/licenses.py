"""Licence detection by n-gram matching and diagonal voting, using only DataFrame operations.

Document n-grams are joined to template n-grams. Each match votes for a diagonal: its position in the
document minus its position in the template. An exact copy puts all its votes on one diagonal, while an
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore
merged, and the span they cover is scored against the full template.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    lag,
    lit,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from nightloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    gram_hash,
    normalized_words,
    rolling_ngram_hashes,
    match_ngrams,
)
from nightloom.llm.license_templates import TEMPLATES, Template
from nightloom.session import create_local_df

# Maximum total template length per scan, to limit the broadcast size.
_MAX_TEMPLATE_CHARACTERS = 2_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Find the spans in each document that match a licence template.

    Text is tokenized with :func:`nightloom.llm.corpus.normalized_words`, and each template must have at least
    ``ngram_size`` words. Diagonals up to ``max_shift`` apart are merged, unless the template requires an exact match.

    Returns ``doc_id``, ``n_words`` and ``matches`` sorted by position. Each match has ``start`` and ``stop`` (a
    half-open range of word indices), ``label``, ``base`` and ``score``. The score is the number of matched
    template words divided by the template length or the span length, whichever is greater.

    Null text has no words and no matches. Rows with the same id (including null) and text are deduplicated
    into one output row. Other columns are ignored, and empty input produces empty output.
    """
    doc_columns = [*DOC_KEY_COLUMNS, "n_words"]
    votes = match_ngrams(
        rolling_ngram_hashes(docs, [ngram_size]),
        broadcast(_template_ngrams(docs.sparkSession, templates, ngram_size)),
    )
    diagonals = votes.groupBy(
        *doc_columns, "hit.template", expr("position - hit.offset AS diagonal")
    ).agg(collect_set("hit.offset").alias("offsets"))

    diagonal_window = Window.partitionBy(*doc_columns, "template").orderBy("diagonal")
    allowed_shift = when(col("template.min_score") < 1, max_shift).otherwise(0)
    starts_new_chain = (
        col("diagonal") - lag("diagonal").over(diagonal_window) > allowed_shift
    )
    chained = diagonals.repartition(*DOC_KEY_COLUMNS).withColumn(
        "chain", count_if(starts_new_chain).over(diagonal_window)
    )
    spans = chained.groupBy(*doc_columns, "template", "chain").agg(
        expr("bigint(min(diagonal + array_min(offsets))) AS start"),
        expr(f"bigint(max(diagonal + array_max(offsets)) + {ngram_size}) AS stop"),
        expr("array_distinct(flatten(collect_set(offsets))) AS offsets"),
    )

    matched_word_count = expr(
        f"size(array_distinct(flatten(transform(offsets, at -> sequence(at, at + {ngram_size - 1})))))"
    )
    scored = spans.withColumn(
        "score", matched_word_count / expr("greatest(template.length, stop - start)")
    )
    match = struct("start", "stop", "template.label", "template.base", "score")
    accepted_match = when(col("score") >= col("template.min_score"), match)
    return (
        scored.groupBy(*doc_columns)
        .agg(sort_array(collect_list(accepted_match)).alias("matches"))
        .drop("text_key")
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return every word n-gram of each template, with its hash and offset."""
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {_MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    rows = [
        (index, tmpl.label, tmpl.text, float(tmpl.min_score), tmpl.base)
        for index, tmpl in enumerate(templates)
    ]
    templates_df = create_local_df(
        spark,
        rows,
        "number INT, label STRING, text STRING, min_score DOUBLE, base BOOLEAN",
    )
    too_short_error = raise_error(
        concat(lit(f"a template has fewer than {ngram_size} words: "), "text")
    )
    last_offset = when(
        size("words") >= ngram_size, size("words") - ngram_size
    ).otherwise(too_short_error)
    offsets_df = templates_df.withColumn("words", normalized_words("text")).withColumn(
        "offset", explode(sequence(lit(0), last_offset))
    )
    ngram = F.slice("words", col("offset") + 1, ngram_size)
    template = struct(
        "number", "label", "base", "min_score", size("words").alias("length")
    )
    hit = struct(template.alias("template"), "offset")
    return offsets_df.select(
        gram_hash(ngram).alias("gram_hash"), ngram.alias("gram"), hit.alias("hit")
    )
