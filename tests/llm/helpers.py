"""Synthetic text generators and pure Python reference implementations of shared operator logic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words. Different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(length)
    ]


def text(*parts: list[str] | str) -> str:
    return " ".join(part if isinstance(part, str) else " ".join(part) for part in parts)


def split_words(content: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower().decode()
    )


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df)))
