"""Equal-width bin numbers that agree exactly with edge-by-edge comparison.

Edges are ``e_k = lo + k * ((hi - lo) / n)`` in double arithmetic; ``x`` falls in
bin ``k`` when ``e_k <= x < e_(k+1)``, and the last bin also takes ``x = hi``.
A plain ``floor((x - lo) / width)`` disagrees with those edges for values that
sit on an edge (two-decimal scores often do) or close together, so ``x`` is
compared with the edges themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge(lo: Column, hi: Column, n: int, k: Column) -> Column:
    return lo + k.cast("double") * ((hi - lo) / F.lit(float(n)))


def bin_index(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """0-based bin of ``x`` in [lo, hi] split into ``n`` bins; NULL outside or for NULL."""
    k = F.lit(0)
    for i in range(1, n):
        k = k + (x >= edge(lo, hi, n, F.lit(i))).cast("int")
    return F.when((x >= lo) & (x <= hi), k)
