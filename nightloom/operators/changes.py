"""Change data capture: select the source rows that are new or updated since the last load."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, isnull, lit
from pyspark.sql.types import ArrayType

from nightloom.functions.times import scale_epoch

CursorMarks = Mapping[str, int | None]
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AnyAgeFilter:
    """A row filter expected to match both old and recent rows. This is only a hint and does not affect results."""

    pick: RowFilter

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.pick(rows)


@dataclass(frozen=True)
class ChangeFilter:
    """Configuration for detecting changed rows in a source.

    Attributes:
        columns: Timestamp columns that are updated when a row changes. Dotted paths may traverse an array.
        unit: The timestamp unit, ``s`` or ``ms``.
        inclusive: Whether a timestamp equal to its high-water mark counts as changed.
        or_null: Rows where this column is null are read on every run, since no cursor would ever match them.
        where: An additional SQL predicate that changed rows must satisfy.
    """

    columns: tuple[str, ...]
    unit: str = "ms"
    inclusive: bool = False
    or_null: str | None = None
    where: str | None = None

    def marks_at(self, cursor: int) -> CursorMarks:
        """Convert a cursor in epoch seconds to a high-water mark for each column."""
        return dict.fromkeys(self.columns, scale_epoch(cursor, self.unit))

    def apply(self, rows: DataFrame, marks: CursorMarks) -> DataFrame:
        return filter_changed_since(
            rows,
            marks,
            inclusive=self.inclusive,
            or_null=self.or_null,
            where=self.where,
        )


def filter_changed_since(
    rows: DataFrame,
    marks: CursorMarks,
    *,
    inclusive: bool = False,
    or_null: str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Keep rows where any column exceeds its high-water mark. A null timestamp never exceeds a mark.

    The marks are numeric literals, so the filter is pushed down to the source database or the Parquet scan.
    """
    is_changed = exceeds_marks(rows, marks, inclusive=inclusive)
    if or_null:
        is_changed |= isnull(or_null)
    rows = rows.filter(is_changed)
    return rows if where is None else rows.filter(where)


def exceeds_marks(
    rows: DataFrame, marks: CursorMarks, *, inclusive: bool = False
) -> Column:
    """Build a predicate for whether any column exceeds its high-water mark. If any mark is null, all rows match."""
    if None in marks.values():
        return lit(True)
    compare = operator.ge if inclusive else operator.gt
    return reduce(
        operator.or_,
        (compare(_latest_time(rows, path), mark) for path, mark in marks.items()),
    )


def _latest_time(rows: DataFrame, path: str) -> Column:
    traverses_array = "." in path and isinstance(
        rows.select(path).schema[0].dataType, ArrayType
    )
    return array_max(path) if traverses_array else col(path)


def compute_high_water_marks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the maximum of each column, computed in one pass."""
    return rows.agg(*[F.max(column).alias(column) for column in columns])


def fetch_high_water_marks(
    rows: DataFrame | None, columns: Sequence[str], overlap: int = 0
) -> CursorMarks:
    """Collect a table's high-water marks, minus ``overlap``. They are None for a missing or empty table."""
    if rows is None:
        return dict.fromkeys(columns)
    (marks,) = compute_high_water_marks(rows, columns).collect()
    return {
        column: None if mark is None else mark - overlap
        for column, mark in zip(columns, marks)
    }


def compute_lower_bound(
    rows: DataFrame, column: str, default: int | date | None = None
) -> DataFrame:
    """Return a single row with the minimum of a column, or ``default`` if it has no non-null values."""
    return rows.agg(coalesce(F.min(column), lit(default)).alias(column))


def filter_by_bound(
    rows: DataFrame, bound: DataFrame, condition: Callable[[Column], Column]
) -> DataFrame:
    """Filter against the single value in ``bound``, which Spark evaluates once as a scalar subquery."""
    return rows.filter(condition(bound.scalar()))


def filter_by_fields(rows: DataFrame, expected: Mapping[str, object]) -> DataFrame:
    """Keep rows whose fields all equal the expected values. A null field never matches."""
    return rows.filter(
        reduce(operator.and_, (col(name) == value for name, value in expected.items()))
    )
