"""Test repeated passage removal against a brute-force index of all sliding windows."""

import random
from collections import Counter

import pytest

from nightloom.llm import batches
from nightloom.llm.substrings import remove_repeated_passages
from tests.llm.helpers import to_row_multiset, generate_words, text


def brute_force_passage_removal(rows, window):
    tokenized = [
        (doc_id, [word.decode() for word in (content or "").encode().split()])
        for doc_id, content in rows
    ]
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, words)
        for doc_id, words in tokenized
    ]
    first_seen_rank, result = {}, Counter()
    for rank, doc_id, words in sorted(ranked, key=lambda doc: doc[0]):
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_seen_rank.setdefault(tuple(words[start : start + window]), rank)
                < rank
            ):
                removed.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        result[doc_id, deduplicated_text, len(words), len(removed)] += 1
    return result


def run_passage_removal(docs, **options):
    return to_row_multiset(
        remove_repeated_passages(docs, **options),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )


def test_edge_cases_match_brute_force_with_default_window(documents):
    passage = generate_words(1, 70)
    rows = [
        (-5, text(generate_words(2, 30), passage)),
        (1, text(passage[:49], "x", passage[1:51], generate_words(3, 10))),
        (2, "\t\n".join(passage) + "\x0b\x0c\r"),
        (3, text(passage).upper()),
        (4, " ".join(passage)),
        (5, text(generate_words(4, 60), generate_words(4, 60))),
        (6, None),
        (7, ""),
        (None, text(passage, generate_words(5, 55))),
        *[(8, text(generate_words(6, 80)))] * 2,
        (9, text(generate_words(7, 200_000), passage, "z" * 100_000)),
        (10, "la " * 3000),
        (11, "la " * 60 + "nul\x00byte"),
    ]
    assert run_passage_removal(documents(*rows)) == brute_force_passage_removal(
        rows, 50
    )


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_runs"), [(6, 2, 3), (5, 5, 1000)]
)
def test_skewed_buckets_and_small_slices_match_brute_force(
    documents, monkeypatch, window, minimiser, bucket_runs
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rng = random.Random(window)
    rows = [(i, text(rng.choices("abc", k=rng.randint(0, 40)))) for i in range(120)]
    rows += [(200 + i, rows[7][1]) for i in range(60)]
    actual = run_passage_removal(
        documents(*rows), window=window, minimiser=minimiser, bucket_runs=bucket_runs
    )
    assert actual == brute_force_passage_removal(rows, window)


def test_removed_ranges_are_merged(documents):
    docs = documents((1, "a b c d - e f g"), (2, "x a b c d y e f g"))
    (row,) = (
        remove_repeated_passages(docs, window=3, minimiser=2)
        .filter("doc_id = 2")
        .collect()
    )
    assert (row.text, [tuple(span) for span in row.removed]) == (
        "x y",
        [(1, 5), (6, 9)],
    )


def test_empty_input(documents):
    assert not run_passage_removal(documents())
