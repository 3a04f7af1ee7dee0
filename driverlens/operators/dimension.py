"""Joining small dimensions onto the large answer table.

A dimension is aggregated to its key and written once, so its true size is
known.  One of up to ``BROADCAST_CELLS`` values (some tens of MB in memory) is
sent to every executor, so the answers are joined where they lie.  A larger one
follows ``spark.sql.autoBroadcastJoinThreshold`` and may be joined by a shuffle,
in which adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.session import materialize

BROADCAST_CELLS = 4_000_000


def stored_dimension(dim: DataFrame, row_cells: int | None = None) -> DataFrame:
    """``dim`` as a stored table, for joins that should follow its true size.

    ``row_cells`` is the number of values in a row, if columns hold several.
    """
    stored = materialize(dim, "dimension")
    cells = stored.count() * (row_cells or len(stored.columns))
    return F.broadcast(stored) if cells <= BROADCAST_CELLS else stored
