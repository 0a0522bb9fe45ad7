"""Queries that apply each corpus operator to a full table, given a Spark session and an input directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``. Where a result can be expressed
in SQL, the equivalent DuckDB query follows the function.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, sha2

from nightloom.folders import new_checkpoint_path, materialize
from nightloom.llm.decontamination import find_contamination
from nightloom.llm.exact_copies import group_exact_duplicates
from nightloom.llm.licenses import scan_licenses
from nightloom.llm.main_text import extract_main_text
from nightloom.llm.mixing import mix_sources, compute_sampling_rates
from nightloom.llm.near_copies import near_copy_classes
from nightloom.llm.substrings import remove_repeated_passages
from nightloom.llm.token_files import read_token_files, write_token_files
from nightloom.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from nightloom.llm.web_archives import locate_records, read_records, write_packages
from nightloom.sources.inputs import Inputs

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

_SQL_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(Inputs(spark, data_dir).table("documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        QUALIFY count(*) OVER ahead = 50),
    repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in id order and return a summary of the files' contents."""
    return tokenise(spark, Inputs(spark, data_dir).table("documents"), ("doc_id",))


def tokenise(
    spark: SparkSession, docs: DataFrame, sort_columns: tuple[str, ...]
) -> DataFrame:
    """Write token files to the shared checkpoint directory and read back each document's position and checksum.

    The tokenizer is loaded from the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = new_checkpoint_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
        sort_columns,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum, "position"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, listing toxic spans as comma-separated ``start-stop`` code point ranges."""
    scored = score_toxicity(
        Inputs(spark, data_dir).table("documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        expr(
            "array_join(transform(spans, span -> span.start || '-' || span.stop), ',') AS offsets"
        ),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    inputs = Inputs(spark, data_dir)
    return train_toxicity(
        inputs.table("documents"), inputs.table("labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return group_exact_duplicates(
        Inputs(spark, data_dir).table("documents")
    ).withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(Inputs(spark, data_dir).table("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matching items."""
    inputs = Inputs(spark, data_dir)
    return find_contamination(
        inputs.table("documents"), inputs.table("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_SQL_PLAIN_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_SQL_PLAIN_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item, words[place : place + 9] AS gram
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    places AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM words),
    grams AS (SELECT doc_id, place, ahead[:size] AS gram FROM places, (SELECT DISTINCT len(gram) AS size FROM windows)),
    hits AS (SELECT doc_id, item, unnest(range(place, place + len(gram))) AS hit FROM grams JOIN windows USING (gram)),
    found AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS names
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(names, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = Inputs(spark, data_dir).table("documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base licence phrase positions, detected licences and highest match score."""
    license_matches = scan_licenses(Inputs(spark, data_dir).table("documents"))
    return license_matches.withColumn(
        "base", F.filter("matches", lambda match: match["base"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


# Covers the columns of ``license_findings`` that depend only on the base phrases.
BASE_LICENSE_PLACES_SQL = f"""
    WITH docs AS (SELECT doc_id, {_SQL_PLAIN_WORDS} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs),
    places AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
        FROM words),
    named AS (
        SELECT doc_id, place,
               CASE WHEN ahead = ['under', 'the', 'mit', 'license'] THEN 'mit'
                    WHEN ahead = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                    WHEN ahead[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
        FROM places),
    found AS (
        SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
               string_agg(DISTINCT label, ',' ORDER BY label) AS names
        FROM named WHERE label IS NOT NULL GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
           coalesce(names, '') AS base_labels
    FROM docs LEFT JOIN found USING (doc_id)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, weighted Jaccard similarity >= 0.8)."""
    return near_copy_classes(Inputs(spark, data_dir).table("documents")).select(
        "doc_id", "class_id", "kept"
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and resolve each revisit record to the response with its payload."""
    output_dir = new_checkpoint_path(spark, "packages")
    write_packages(
        Inputs(spark, data_dir).table("pages"), output_dir, datetime.now(UTC)
    )
    records = read_records(locate_records(spark, output_dir)).withColumn(
        "size", length("payload").cast("long")
    )
    records = records.select(
        "page_id", "record_type", "record_id", "refers_to", "payload_digest", "size"
    )
    records = materialize(records, new_checkpoint_path(spark, "records"))
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS response",
        "page_id AS holder",
        "size AS payload_bytes",
        "payload_digest",
    )
    pages = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, record_id) AS response"
    )
    return pages.join(responses.distinct(), "response", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder, NULL) AS refers_to",
    )


WEB_ARCHIVE_ROUND_TRIP_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
               nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
        FROM pages)
    SELECT page_id, payload_bytes,
           array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place : place + 4])::INT + 1]
                            FOR place IN range(1, 160, 5)], '') AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""
