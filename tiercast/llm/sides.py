"""Choose how one side of a join travels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of up to this many narrow rows (some 50 MB) is sent to all executors; a larger one is shuffled.
SMALL_ROWS = 1_000_000


def sent_if_small(side: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has at most SMALL_ROWS rows."""
    return F.broadcast(side) if side.count() <= SMALL_ROWS else side
