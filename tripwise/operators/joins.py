"""Joins against small per-key tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 500_000


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table with a lookup table keyed by ``on``.

    The lookup side is counted first. Under ``max_rows`` it is broadcast, so
    the large side is never shuffled and a hot key (one file or taxi holding
    a third of the rows) cannot pile up in one task. Above the bound it is a
    shuffle join, where adaptive execution's skew handling splits hot
    partitions.
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
