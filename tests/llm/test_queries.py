"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import html
import os
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nightloom.folders import materialize
from nightloom.llm import queries
from tests.llm.conftest import with_conflicting_columns
from tests.llm.helpers import to_row_multiset, generate_words, text

WITH_SQL = {
    "passages": (
        queries.repeated_passage_removal,
        queries.REPEATED_PASSAGE_REMOVAL_SQL,
        [],
    ),
    "copies": (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, []),
    "benchmark": (
        queries.benchmark_contamination,
        queries.BENCHMARK_CONTAMINATION_SQL,
        [],
    ),
    "licenses": (
        queries.license_findings,
        queries.BASE_LICENSE_PLACES_SQL,
        ["labels", "score"],
    ),
    "archives": (
        queries.web_archive_round_trip,
        queries.WEB_ARCHIVE_ROUND_TRIP_SQL,
        [],
    ),
}


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    query, sql, extra_columns = WITH_SQL[name]
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    actual = query(spark, sample)
    assert actual.columns == expected.columns + extra_columns
    assert {dtype for _, dtype in actual.dtypes} <= {
        "bigint",
        "string",
        "boolean",
        "double",
    }
    assert to_row_multiset(actual, *expected.columns) == Counter(expected.fetchall())


def test_token_files_match_tokenizer_output(spark, sample):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_rows(sample, "documents"))
    )
    tokens = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, tokens), initial=0),
        map(len, tokens),
        map(zlib.crc32, tokens),
    )
    index_df = queries.token_file_round_trip(spark, sample)
    assert to_row_multiset(
        index_df, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == Counter(expected)


def test_toxicity_f1_score_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    labeled_scores = [
        (row["toxic"], scores_by_id[row["doc_id"]])
        for row in read_rows(data_dir, "labels")
    ]
    confusion = Counter(
        (toxic, row.predicted) for toxic, row in labeled_scores if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_extracted_main_text_matches_article_element(spark, sample):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    articles = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(sample, "pages")
    ]
    extracted_df = queries.page_main_texts(spark, sample)
    assert to_row_multiset(
        extracted_df, "page_id", "url", "text", "n_chars"
    ) == Counter((*row, len(row[2])) for row in articles)


def test_every_pipeline_stage_takes_effect(spark, sample, frame, tmp_path):
    original = generate_words(1, 300)
    benchmark_text = read_rows(sample, "benchmark")[0]["text"]
    # The last text is synthetic toxic content.
    injected_texts = [
        text(original),
        text(original[3:]),
        text(generate_words(2, 50), benchmark_text),
        text(generate_words(3, 20), "idiot scum clown " * 3),
    ]
    edge_case_rows = [
        (9004, None, None, None, None),
        (None, "no id", "en", "src1", 5),
        (9005, text(generate_words(4, 100_000)), "", "src1", 0),
    ]
    injected_rows = [
        (9000 + index, content, "en", "src1", 0)
        for index, content in enumerate(injected_texts)
    ]
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    docs_df = with_conflicting_columns(
        docs_df.union(
            frame(docs_df.schema, *injected_rows, injected_rows[0], *edge_case_rows)
        )
    )

    columns = docs_df.columns
    counts = [to_row_multiset(docs_df, "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample), str(tmp_path / name))
        counts.append(to_row_multiset(docs_df, "doc_id"))
    dropped_ids = [
        {doc_id for (doc_id,) in before - after if doc_id >= 9000}
        for before, after in zip(counts, counts[1:4])
    ]
    assert dropped_ids == [{9003}, {9000, 9001}, {9002}] and counts[3][(9000,)] == 1
    assert (
        counts[4].keys() < counts[3].keys()
        and max(counts[4].values()) > 1
        and counts[5] == counts[4]
    )
    index_rows = docs_df.orderBy("position").collect()
    assert [row.start for row in index_rows] == list(
        accumulate((row.n_tokens for row in index_rows[:-1]), initial=0)
    )


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
