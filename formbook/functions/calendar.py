"""Bands and calendar parts as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance band presets: (upper edge exclusive, label) pairs, then the label above the last edge.
DISTANCE_BANDS = {
    "five": ([(1400, "sprint"), (1800, "mile"), (2200, "intermediate"), (2800, "long_intermediate")], "long"),
    "four": ([(1400, "sprint"), (1800, "mile"), (2200, "intermediate")], "long"),
}


def bucketize(c: Column, edges: Sequence[tuple[float, str]], above: str, closed: str = "left") -> Column:
    """Label a value by band.  ``closed='left'`` bands are [lo, hi); ``'right'`` bands are (lo, hi]."""
    expr = None
    for edge, label in edges:
        cond = c < edge if closed == "left" else c <= edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(above))


def distance_band(c: Column, preset: str = "five") -> Column:
    edges, above = DISTANCE_BANDS[preset]
    return bucketize(c, edges, above)


def season_index(date: Column) -> Column:
    """Season as month % 12 div 3: 0 winter (Dec-Feb), 1 spring, 2 summer, 3 autumn."""
    return F.floor((F.month(date) % 12) / 3).cast("int")


def season_name(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in ("winter", "spring", "summer", "autumn")]), season_index(date) + 1)


def calendar_parts(date: Column) -> dict[str, Column]:
    return {
        "year": F.year(date), "month": F.month(date), "quarter": F.quarter(date),
        "weekday": F.weekday(date), "season": season_index(date),
    }
