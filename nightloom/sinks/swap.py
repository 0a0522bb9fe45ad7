"""Crash-safe commits of staged folders using renames.

Renames are recorded in a write-ahead journal, which is cleared after the last one completes. If a rename fails,
the earlier ones are rolled back. If the process crashes, the journal is replayed the next time a table in the
same parent folder is opened.
"""

import json
from collections.abc import Iterable, Sequence
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

from nightloom.folders import list_folder, create_text_file, move, read_text

Move = tuple[str, str]

STAGING = "_staging"
RETIRED = "_retired"
_NOTES = "_swaps"

# Held during a swap so that other threads in this process neither see partial state nor treat its journal as stale.
MOVING = RLock()


def atomic_swap(
    spark: SparkSession, parent: str, moves: Sequence[Move], work: str
) -> None:
    """Apply all renames or none, then move the journal to the ``work`` folder. Paths are relative to ``parent``."""
    journal = f"{_NOTES}/{uuid4().hex}.json"
    with MOVING:
        create_text_file(spark, f"{parent}/{journal}", json.dumps(moves))
        try:
            _apply_moves(spark, parent, moves)
        except Exception:
            _apply_moves(
                spark,
                parent,
                [
                    *[(new, old) for old, new in reversed(moves)],
                    (journal, f"{work}/note"),
                ],
            )
            raise
        _apply_moves(spark, parent, [(journal, f"{work}/note")])


def recover_interrupted_swaps(spark: SparkSession, parent: str) -> None:
    """Complete any swaps interrupted by a crash by replaying their journals."""
    with MOVING:
        for name in list_folder(spark, f"{parent}/{_NOTES}"):
            if name.endswith(".json"):
                moves = json.loads(read_text(spark, f"{parent}/{_NOTES}/{name}"))
                _apply_moves(
                    spark, parent, [*moves, (f"{_NOTES}/{name}", f"{RETIRED}/{name}")]
                )


def _apply_moves(spark: SparkSession, parent: str, moves: Iterable[Move]) -> None:
    for source, target in moves:
        move(spark, f"{parent}/{source}", f"{parent}/{target}")
