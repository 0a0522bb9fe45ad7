"""Pure-Python reference model for the merge operations, using lists of dicts as tables."""

from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta, timezone

LOCAL_TIMEZONE = timezone(timedelta(hours=5, minutes=30))


def cursor_ms(run_date: date) -> int:
    """Return the cursor saved by the nightly run on ``run_date``, in epoch milliseconds."""
    return (
        int(
            datetime(
                run_date.year,
                run_date.month,
                run_date.day,
                0,
                1,
                50,
                tzinfo=LOCAL_TIMEZONE,
            ).timestamp()
        )
        * 1000
    )


def group_by(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    return groups


def filter_valid(records: Iterable[dict]) -> list[dict]:
    return [record for record in records if not record["reason"]]


def accepted(deliveries: Iterable[tuple], budget: int = 0) -> Iterator[tuple]:
    """Yield the label and valid records of each delivery within the error budget."""
    return (
        (label, filter_valid(records))
        for label, records in deliveries
        if len(records) - len(filter_valid(records)) <= budget
    )


def upsert(
    target: list[dict], delta: list[dict], *key: str, null_as: int | None = None
) -> list[dict]:
    delta_keys = {
        tuple(null_as if row[column] is None else row[column] for column in key)
        for row in delta
    }
    delta_keys = {values for values in delta_keys if None not in values}
    return [
        row for row in target if tuple(row[column] for column in key) not in delta_keys
    ] + delta


def upsert_all(
    deliveries: Iterable[tuple], *key: str, null_as: int | None = None
) -> list[dict]:
    target = []
    for _, delta in deliveries:
        target = upsert(target, delta, *key, null_as=null_as)
    return target


def get_last_delivery_records(deliveries: Iterable[tuple]) -> list[dict]:
    return [[], *[records for _, records in deliveries]][-1]


def greatest(values: Iterable[int | None]) -> int | None:
    return max((value for value in values if value is not None), default=None)


class Sparse(dict):
    """A row that returns None for missing columns."""

    def __missing__(self, column: str) -> None:
        return None


def explode(
    rows: Iterable[dict], array_col: str, position_col: str = "position", **aliases: str
) -> list[Sparse]:
    """Return one row per array element. Like ``explode_outer``, keep rows whose array is null or empty."""
    return [
        Sparse(
            row,
            **{position_col: pos},
            **{
                aliases.get(name, name): value
                for name, value in (element or {}).items()
            }
        )
        for row in rows
        for pos, element in list(enumerate(row[array_col] or [], start=1))
        or [(None, None)]
    ]


def flatten_struct(
    rows: Iterable[dict], struct_col: str, prefix: str = ""
) -> list[Sparse]:
    """Add a struct's fields to each row as top-level columns."""
    return [
        Sparse(
            row,
            **{prefix + name: value for name, value in (row[struct_col] or {}).items()}
        )
        for row in rows
    ]
