"""Keep one row per key by a total order, as a two-phase aggregation.

``min(struct(order..., values...))`` is merged map-side before the shuffle, so
a hot key (a third of all rows under one visitor or one NULL key) shrinks to
one row per input partition instead of landing whole in one task.  Exact copies
compare equal, so repeated table rows need no separate de-duplication here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = 2**63 - 1


def newest_first(ts: Column) -> Column:
    """Sort key that puts the newest timestamp first (NULL last)."""
    return F.coalesce(-F.unix_micros(ts), F.lit(_LAST))


def first_by_order(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """For each ``keys`` group, the ``values`` of the row that sorts first by ``order``.

    The order must be total within a group (end it with a unique column) so the
    result does not depend on partitioning or file order.  NULL keys form one group.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v).alias(v) for v in values])
    winners = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return winners.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values if v not in keys])
