"""Numeric column expressions: clamps, decades, bins and rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed age bins: edges and their labels (the last bin ends below 100).
AGE_EDGES = [0, 18, 25, 35, 45, 55, 65, 100]
AGE_LABELS = ["0-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest)."""
    x = _col(c)
    out = x
    if lo is not None and hi is not None:
        out = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    elif lo is not None:
        out = F.when(x < lo, F.lit(lo)).otherwise(x)
    elif hi is not None:
        out = F.when(x > hi, F.lit(hi)).otherwise(x)
    return out.cast("double")


def decade(c) -> Column:
    """floor(x / 10) * 10 as a double; null stays null."""
    return (F.floor(_col(c) / 10) * 10).cast("double")


def cut_bins(c, edges=AGE_EDGES, labels=AGE_LABELS) -> Column:
    """Label of the left-closed bin [edges[i], edges[i+1]) holding x, else null."""
    x = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def smart_round(c, lo: float = 0.1, hi: float = 0.9) -> Column:
    """Floor when the fraction is <= lo, ceil when >= hi, otherwise unchanged."""
    x = _col(c)
    fl = F.floor(x).cast("double")
    frac = x - fl
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(frac <= lo, fl)
            .when(frac >= hi, F.ceil(x).cast("double"))
            .otherwise(x))
