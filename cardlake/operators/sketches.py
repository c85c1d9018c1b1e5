"""Mergeable sketches: distinct counts and quantiles with bounded error in one pass.

Both aggregates keep a small fixed-size summary per group and per task, merge
the summaries after the shuffle, and never hold a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def approx_distinct(c: str | Column) -> Column:
    """Estimated number of distinct non-NULL values, within about 1 %, the same however rows are spread over partitions.

    A full sketch's own estimate depends on the order in which rows came in.
    That of a union does not, so the sketch is united with itself.
    """
    sketch = F.hll_sketch_agg(F.col(c) if isinstance(c, str) else c, 14)
    return F.round(F.hll_sketch_estimate(F.hll_union(sketch, sketch))).cast("double")


def approx_quantiles(c: str | Column, qs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Values at the given ranks with rank error about 1/accuracy; each is a value of the group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, list(qs), accuracy)
