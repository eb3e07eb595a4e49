"""Broadcasts whose size is checked before they are used.

A broadcast side is copied to every executor, so it may only be used when its
row count is known to be small. ``broadcast_bounded`` takes a proven upper
bound (for example: parties are at most twice the number of case lines);
``broadcast_counted`` checkpoints and counts the side first. Beyond the limit both return the
plain side and Spark plans a shuffle join, with adaptive execution splitting
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "spark.ledgerforge.broadcastRows"


def broadcast_limit(df: DataFrame) -> int:
    """Largest row count this session allows for a broadcast side."""
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def broadcast_bounded(df: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast hint when ``bound_rows`` (a proven upper bound on df's rows) is within the limit."""
    return F.broadcast(df) if bound_rows <= broadcast_limit(df) else df


def broadcast_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoints ``df``, counts it, and hints a broadcast when the count is within the limit.

    The checkpoint makes the count and the later join read the same rows,
    computed once.
    """
    side = materialize(df)
    n = side.count()
    return broadcast_bounded(side, n), n


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's reliable checkpoint folder and reads it back.

    Cuts lineage so later stages and retries after a lost executor do not
    recompute it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
