"""Tests for detecting license phrases and edited license notices."""

import random

import pytest

from nightloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from nightloom.llm.licenses import scan_licenses
from tests.llm.helpers import split_words, generate_words, uses_python_workers, text


def places(content):
    words = split_words(content)
    phrases = [
        (template.label, split_words(template.text)) for template in BASE_PHRASES
    ]
    starts = range(len(words))
    return tuple(
        (start, label)
        for start in starts
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    )


def test_base_phrase_positions_match_brute_force(documents):
    rng = random.Random(1)
    parts = [
        "under the",
        "MIT",
        "license",
        "Apache License,",
        "version",
        "2",
        "20",
        "CC",
        "by-nc",
        "cc by nc",
    ]
    rows = [(doc_id, text(rng.choices(parts, k=60))) for doc_id in range(60)]
    rows += [(70, None), (71, ""), (None, "cc by nc"), (None, "CC BY NÇ"), rows[0]]
    rows += [(72, text(generate_words(1, 150_000), "under the mit license " * 5000))]
    scanned_df = scan_licenses(documents(*rows))
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches if match.base),
        )
        for row in scanned_df.collect()
    ]
    assert len(actual) == len(set(rows))
    assert set(actual) == {
        (doc_id, len(split_words(content)), places(content)) for doc_id, content in rows
    }
    assert not uses_python_workers(scanned_df)


def test_detects_edited_notice_within_max_shift(documents):
    notice = split_words(
        next(template.text for template in NOTICES if template.label == "mit")
    )
    docs_df = documents(
        (1, text(generate_words(1, 5), notice)),
        (
            2,
            text(
                generate_words(1, 5),
                notice[:15],
                "three new words",
                notice[15:30],
                notice[32:],
                generate_words(2, 5),
            ),
        ),
        (
            3,
            text(
                notice[:15],
                generate_words(3, 200),
                notice[15:30],
                generate_words(4, 200),
                notice[30:],
            ),
        ),
        (4, text(notice[:20])),
    )
    matches_by_id = {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in scan_licenses(docs_df).collect()
    }
    n_words = len(notice)
    edited_match = (5, n_words + 6, "mit", False, (n_words - 2) / (n_words + 1))
    assert matches_by_id == {
        1: [(5, n_words + 5, "mit", False, 1.0)],
        2: [edited_match],
        3: [],
        4: [],
    }
    assert (
        scan_licenses(docs_df.filter("doc_id = 2"), max_shift=0).first().matches == []
    )


def test_rejects_template_shorter_than_ngram_size(documents):
    with pytest.raises(Exception, match="fewer than 3 words"):
        scan_licenses(documents((1, "x")), [Template("x", "too short")]).collect()


def test_empty_input(documents):
    assert scan_licenses(documents()).count() == 0
