"""Column-name rules of the two load profiles.

Both are available as Spark expressions (to map names held in a column, such as
the field names found in landed records) and as plain Python (to rename a
DataFrame's columns on the driver, which only touches the schema).
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snake-case rule, applied in order: split a lower-case letter or digit from a
# following capital; split a run of capitals from a capital followed by a
# lower-case letter; turn each run of other characters into '_'; lower-case and
# strip outer '_'.
_SNAKE_STEPS = [
    (r"([a-z0-9])([A-Z])", r"\1_\2", "$1_$2"),
    (r"([A-Z]+)([A-Z][a-z])", r"\1_\2", "$1_$2"),
    (r"[^a-zA-Z0-9]+", "_", "_"),
]


class ColumnCollisionError(ValueError):
    """Two source names map to the same column name."""


def snake_case(name: str) -> str:
    """``volumeUsd24Hr`` -> ``volume_usd24_hr``."""
    for pattern, py_repl, _ in _SNAKE_STEPS:
        name = re.sub(pattern, py_repl, name)
    return name.lower().strip("_")


def snake_case_col(name: Column | str) -> Column:
    """Spark expression of :func:`snake_case`."""
    c = F.col(name) if isinstance(name, str) else name
    for pattern, _, java_repl in _SNAKE_STEPS:
        c = F.regexp_replace(c, pattern, java_repl)
    return F.regexp_replace(F.lower(c), r"^_+|_+$", "")


def lower_name(name: str) -> str:
    """``" MarketCapUsd "`` -> ``marketcapusd``."""
    return name.strip().lower()


def lower_name_col(name: Column | str) -> Column:
    """Spark expression of :func:`lower_name`."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def check_collisions(mapping: dict[str, str]) -> None:
    """Raise when two source names map to the same target name."""
    counts = Counter(mapping.values())
    clashes = sorted(t for t, n in counts.items() if n > 1)
    if clashes:
        pairs = {t: sorted(s for s, v in mapping.items() if v == t) for t in clashes}
        raise ColumnCollisionError(f"column names collide: {pairs}")
