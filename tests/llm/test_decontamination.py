"""Tests for benchmark n-gram decontamination, checked against a brute-force scan."""

import pytest

from nightloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.helpers import (
    to_row_multiset,
    split_words,
    generate_words,
    uses_python_workers,
    text,
)

QUESTION = generate_words(1, 25)
BENCHMARK_ITEMS = [
    (9, text(QUESTION)),
    (10, text(QUESTION[10:])),
    (3, "Short É item"),
    (4, None),
    (5, "?!"),
    (None, "nameless"),
]
ROWS = [
    (1, text(generate_words(2, 9), ", ".join(QUESTION).title(), generate_words(3, 4))),
    (2, text(QUESTION[:9], "x", QUESTION[9:18])),
    (3, "A SHORT-É item, short é item; short É"),
    (4, None),
    (5, ""),
    (None, "the nameless one"),
    (None, "clean"),
    *[(6, text(QUESTION[:10]))] * 2,
    (7, text(generate_words(4, 150_000), QUESTION * 2000)),
]


@pytest.fixture
def benchmark(frame):
    return frame("item_id BIGINT, text STRING", *BENCHMARK_ITEMS, BENCHMARK_ITEMS[0])


def brute_force_contamination(content):
    ngram_index = {}
    words = split_words(content)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), []).append(
                item_id
            )
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids.update(
                    str(item_id) for item_id in item_ids if item_id is not None
                )
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3000])
def test_matches_brute_force_regardless_of_broadcast_limit(
    documents, benchmark, broadcast_bytes
):
    contamination_df = find_contamination(
        documents(*ROWS), benchmark, broadcast_bytes=broadcast_bytes
    )
    actual = [
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row["items"]))
        for row in contamination_df.collect()
    ]
    assert len(actual) == len(set(ROWS))
    assert set(actual) == {
        (doc_id, *brute_force_contamination(content)) for doc_id, content in ROWS
    }
    assert not uses_python_workers(contamination_df)


def test_drop_contaminated_preserves_clean_rows(documents, benchmark):
    docs_df = documents(*ROWS[:-1], ROWS[1])
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_row_multiset(clean_df, "doc_id", "text") == {
        ROWS[1]: 2,
        (4, None): 1,
        (5, ""): 1,
        (None, "clean"): 1,
    }


def test_span_removal_preserves_surrounding_text(documents, benchmark):
    docs_df = documents(
        (1, "Keep:  Short É item!\nAnd 😀 NAMELESS too."),
        (2, None),
        (3, " as is "),
        (4, "nameless"),
    )
    clean_df = remove_contaminated_spans(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert set(to_row_multiset(clean_df, "doc_id", "text")) == {
        (1, "Keep!\nAnd 😀 too."),
        (2, None),
        (3, " as is "),
        (4, ""),
    }


def test_empty_tables(documents, benchmark):
    assert find_contamination(documents(), benchmark).count() == 0
    (row,) = find_contamination(documents(ROWS[0]), benchmark.limit(0)).collect()
    assert (row.n_words, row.hit_words) == (38, [])
