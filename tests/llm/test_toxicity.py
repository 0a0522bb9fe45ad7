"""Test the CRF against an enumeration of all tag sequences, and the trained toxicity model on unseen texts."""

import random
from itertools import product

import numpy as np
import pytest

from nightloom.llm import crf
from nightloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.helpers import to_row_multiset, generate_words, text

# Insults made up for the tests.
INSULTS = ["zorkwit", "zorkwits", "zorkwitted", "grumbag"]


@pytest.mark.parametrize(("coupling", "block"), [(2.0, 200), (-3.0, 4), (12.0, 2)])
def test_crf_marginals_match_brute_force(monkeypatch, coupling, block):
    monkeypatch.setattr(crf, "_BLOCK", block)
    sequences = [
        np.random.default_rng(size).normal(-max(coupling, 0), 2, size)
        for size in (1, 9, 2, 12)
    ]
    unary, pairwise = [], []
    for scores in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
        pairs = tag_sequences * np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
        unary.extend(weights @ tag_sequences / weights.sum())
        pairwise.extend(weights @ pairs / weights.sum())
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in sequences])
    marginals = crf.forward_backward(np.concatenate(sequences), is_first, coupling)
    assert marginals.tagged == pytest.approx(
        unary
    ) and marginals.with_previous == pytest.approx(pairwise)


def generate_toxic_text(seed):
    words = generate_words(seed, 40)
    rng = random.Random(seed)
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    return text(words)


def test_training_on_document_labels_produces_scores_and_spans(documents, frame):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else text(generate_words(doc_id, 40))
            ),
        )
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (300, 1),
    ]
    model = train_toxicity(
        documents(*rows, (300, None)), frame("doc_id BIGINT, toxic INT", *label_rows)
    )

    quoted = "😀 péri “ZORKWITTERY” dilo grumbag."
    toxic = [
        (1, quoted),
        (2, generate_toxic_text(900)),
        (3, text(generate_words(901, 200_000), INSULTS * 3)),
    ]
    clean = [
        (4, None),
        (5, ""),
        (6, "?!"),
        (None, text(generate_words(902, 50))),
        *[(7, text(generate_words(903, 30_000)))] * 2,
    ]
    docs = documents(*toxic, *clean)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 9 and all(0 <= row.score <= 1 for row in scored)
    assert (
        {row.doc_id for row in scored if row.score >= 0.5}
        == {row.doc_id for row in scored if row.spans}
        == {1, 2, 3}
    )
    assert {row.score for row in scored if row.doc_id in (4, 5, 6)} == {0}
    spans = next(row.spans for row in scored if row.doc_id == 1)
    assert [quoted[start:stop] for start, stop in spans] == ["ZORKWITTERY", "grumbag"]

    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns and to_row_multiset(
        filtered_docs, "doc_id", "text"
    ) == to_row_multiset(documents(*clean), "doc_id", "text")


def test_crf_learns_adjacent_tag_coupling_from_labelled_spans(documents, frame):
    # "rotten" is not toxic on its own; it is part of a toxic span only when it directly precedes the insult.
    prefixes = [
        text(generate_words(doc_id, 10), "rotten", generate_words(doc_id + 500, 5))
        + " "
        for doc_id in range(120)
    ]
    rows = [
        (doc_id, prefix + "rotten grumbag" * (doc_id % 2))
        for doc_id, prefix in enumerate(prefixes)
    ]
    spans = [[{"start": len(prefix), "stop": len(prefix) + 14}] for prefix in prefixes]
    label_rows = [
        (doc_id, doc_id % 2, spans[doc_id] if doc_id % 2 else None)
        for doc_id in range(120)
    ]
    labels = frame(
        "doc_id BIGINT, toxic INT, toxic_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>",
        *label_rows,
    )
    model = train_toxicity(documents(*rows), labels)
    (row,) = score_toxicity(
        documents((1, "ba rotten ce rotten grumbag")), model
    ).collect()
    assert model.tagger.coupling > 0 and [tuple(span) for span in row.spans] == [
        (13, 27)
    ]


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_scores_are_zero_when_training_labels_lack_a_class(documents, frame, marks):
    docs = documents((1, generate_toxic_text(1)))
    model = train_toxicity(docs, frame("doc_id BIGINT, toxic INT", *marks))
    assert score_toxicity(docs, model).collect() == [(1, 0.0, [])]
    assert score_toxicity(documents(), model).count() == 0
