"""Tests for exact deduplication, checked against a dict-based reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from nightloom.llm.exact_copies import group_exact_duplicates, sha256
from tests.llm.helpers import to_row_multiset

COLUMNS = "doc_id", "keep_id", "group_size", "kept"

ROWS = [
    *[(doc_id, "hot") for doc_id in range(100, 160)],
    *[(doc_id, "hat") for doc_id in range(200, 210)],
    *[
        (159, "hot"),
        (None, "hot"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Hot"),
        (5, "hot "),
        (None, "only null ids"),
    ],
    *[
        (6, "long " * 300_000),
        (7, "long " * 300_000),
        (8, "long " * 300_000 + "."),
        (9, "twice"),
        (9, "twice"),
    ],
]


def brute_force_deduplicate(rows):
    groups, result = defaultdict(list), Counter()
    for doc_id, content in rows:
        groups[content or ""].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        result.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return result


@pytest.mark.parametrize(("digest", "rows_per_salt"), [(sha256, 256), (length, 4)])
def test_groups_are_unaffected_by_salting_and_hash_collisions(
    documents, digest, rows_per_salt
):
    assert to_row_multiset(
        group_exact_duplicates(documents(*ROWS), digest, rows_per_salt), *COLUMNS
    ) == brute_force_deduplicate(ROWS)


def test_empty_input(documents):
    assert not to_row_multiset(group_exact_duplicates(documents()), *COLUMNS)
