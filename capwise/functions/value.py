"""Production per dollar and its tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value tiers in rank order with their upper edges (right-closed bins):
# overpaid <= 0 < fair <= 0.05 < solid <= 0.15 < elite.
TIERS = ("overpaid", "fair", "solid", "elite")
TIER_EDGES = (0.0, 0.05, 0.15)


def _num(c: Column) -> Column:
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def value_metric(epa_per_play: Column, aav: Column) -> Column:
    """EPA per play divided by AAV; null when either is missing or AAV is 0."""
    return F.try_divide(_num(epa_per_play), _num(aav))


def value_tier(metric: Column, edges: tuple[float, ...] = TIER_EDGES,
               labels: tuple[str, ...] = TIERS) -> Column:
    """Right-closed bins: ``metric <= edges[i]`` gives ``labels[i]``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    m = _num(metric)
    expr = F.when(m.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(m <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def tier_rank(tier: Column, labels: tuple[str, ...] = TIERS) -> Column:
    expr = F.when(tier.isNull(), F.lit(None).cast("int"))
    for i, label in enumerate(labels, 1):
        expr = expr.when(tier == label, F.lit(i))
    return expr
