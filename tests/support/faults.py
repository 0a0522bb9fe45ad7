"""Fault injection helpers for table writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from nightloom.sinks import swap, table


class SimulatedCrash(BaseException):
    """Simulates the process being killed, so no job handles it."""


@contextmanager
def stopping(
    table_name: str, error: BaseException, after_publishing: bool = False
) -> Iterator[None]:
    """Raise ``error`` once a table's write is staged, either just before or just after it is published."""
    original_publish = table.publish

    def publish_with_fault(staged_writes: Sequence[table.StagedWrite]) -> None:
        has_target_table = any(
            staged_write.table.name == table_name for staged_write in staged_writes
        )
        if not has_target_table or after_publishing:
            original_publish(staged_writes)
        if has_target_table:
            raise error

    with patch.object(table, "publish", publish_with_fault):
        yield


@contextmanager
def failing_rename(number: int, error: BaseException) -> Iterator[None]:
    """Raise ``error`` instead of performing the swap's rename at zero-based index ``number``."""
    original_move, call_counter = swap.move, count()

    def move_with_fault(*args) -> None:
        if next(call_counter) == number:
            raise error
        original_move(*args)

    with patch.object(swap, "move", move_with_fault):
        yield
