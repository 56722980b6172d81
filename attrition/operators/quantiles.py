"""Exact and approximate quantiles without gathering a column in one task.

Exact quantiles are linear interpolations between order statistics at
position ``p * (m - 1)`` of the ``m`` present values (NULL and NaN skipped),
the definition shared by pandas and DuckDB's ``quantile_cont``.

Spark's ``percentile`` aggregate buffers every distinct value in a single
reducer, which does not survive a continuous column at scale. Here each order
statistic is found by distributed selection instead: one pass counts values
per equal-width bin of the current interval (a tiny aggregate with map-side
combine), the bin holding the wanted rank becomes the next interval, and once
an interval holds few enough values its distinct values are fetched and the
rank is read off. Every pass is a scan plus a small aggregate; a few passes
resolve any distribution, and all columns and ranks share each pass.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
RESOLVE_BELOW = 50_000


@dataclass
class _Target:
    column: int
    rank: int
    lo: tuple  # (double, long or None) of the interval's smallest value
    hi: tuple
    below: int  # present values smaller than lo
    size: int  # present values inside [lo, hi]

    @property
    def key(self):
        return (self.column, self.lo, self.hi)


def _masked(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per input column a struct (d, l): d the value as a double, l the exact
    value for integer columns. NaN and NULL become a NULL struct."""
    out = []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType.typeName()
        x = F.col(c)
        if dtype in ("double", "float", "decimal"):
            d = x.cast("double")
            s = F.when(d.isNotNull() & ~F.isnan(d), F.struct(d.alias("d"), F.lit(None).cast("long").alias("l")))
        else:
            s = F.when(x.isNotNull(), F.struct(x.cast("double").alias("d"), x.cast("long").alias("l")))
        out.append(s.alias(f"v{i}"))
    return df.select(*out)


def _between(i: int, lo: tuple, hi: tuple):
    v = F.col(f"v{i}")
    if lo[1] is not None:
        return v.isNotNull() & (v["l"] >= F.lit(lo[1])) & (v["l"] <= F.lit(hi[1]))
    return v.isNotNull() & (v["d"] >= F.lit(lo[0])) & (v["d"] <= F.lit(hi[0]))


def _value(t: tuple):
    return t[1] if t[1] is not None else t[0]


def order_statistics(df: DataFrame, wanted) -> tuple[dict[str, int], dict[tuple[str, int], float | int]]:
    """Exact values at 0-based ranks of each column's sorted present values.

    ``wanted`` maps a column to its ranks, or to a function of the column's
    present-value count that returns them. Returns the present-value count
    per column and a map (column, rank) -> value. Ranks outside [0, m) are
    ignored.
    """
    columns = list(wanted)
    data = _masked(df, columns)
    first = data.agg(
        *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(columns))],
        *[F.min(f"v{i}").alias(f"lo{i}") for i in range(len(columns))],
        *[F.max(f"v{i}").alias(f"hi{i}") for i in range(len(columns))],
    ).collect()[0]
    counts = {c: int(first[f"n{i}"]) for i, c in enumerate(columns)}
    result: dict[tuple[str, int], float | int] = {}
    active: list[_Target] = []
    for i, c in enumerate(columns):
        m = counts[c]
        if not m:
            continue
        lo, hi = tuple(first[f"lo{i}"]), tuple(first[f"hi{i}"])
        ranks = wanted[c](m) if callable(wanted[c]) else wanted[c]
        for r in sorted(set(ranks)):
            if 0 <= r < m:
                active.append(_Target(i, r, lo, hi, 0, m))
    while active:
        for t in active:
            if t.lo == t.hi:
                result[(columns[t.column], t.rank)] = _value(t.lo)
        active = [t for t in active if (columns[t.column], t.rank) not in result]
        if not active:
            break
        small = [t for t in active if t.size <= RESOLVE_BELOW]
        large = [t for t in active if t.size > RESOLVE_BELOW]
        if small:
            _resolve(data, small, result, columns)
        if large:
            _refine(data, large)
        active = [t for t in active if (columns[t.column], t.rank) not in result]
    return counts, result


def _intervals(targets: list[_Target]) -> dict[tuple, int]:
    keys: dict[tuple, int] = {}
    for t in targets:
        keys.setdefault(t.key, len(keys))
    return keys


def _resolve(data: DataFrame, targets: list[_Target], result: dict, columns: list[str]) -> None:
    """Fetch the distinct values, with counts, of small intervals; read ranks off."""
    keys = _intervals(targets)
    parts = [
        F.when(_between(i, lo, hi), F.struct(F.lit(k).alias("k"), F.col(f"v{i}").alias("v")))
        for (i, lo, hi), k in keys.items()
    ]
    rows = (
        data.select(F.explode(F.filter(F.array(*parts), lambda s: s.isNotNull())).alias("s"))
        .groupBy(F.col("s.k").alias("k"), F.col("s.v").alias("v"))
        .count()
        .collect()
    )
    found: dict[int, list] = {}
    for row in rows:
        found.setdefault(row["k"], []).append((tuple(row["v"]), row["count"]))
    for t in targets:
        values = sorted(found.get(keys[t.key], []), key=lambda x: (x[0][0], x[0][1] if x[0][1] is not None else 0))
        need = t.rank - t.below
        seen = 0
        for v, n in values:
            seen += n
            if seen > need:
                result[(columns[t.column], t.rank)] = _value(v)
                break


def _refine(data: DataFrame, targets: list[_Target]) -> None:
    """One histogram pass over large intervals; each target moves into its bin.

    The bin of a value is a non-decreasing function of the value, so bins
    never interleave and each bin's own min and max bound the next interval.
    """
    keys = _intervals(targets)
    parts = []
    for (i, lo, hi), k in keys.items():
        v = F.col(f"v{i}")
        # Infinities have the outer bins to themselves; halves keep the width finite.
        low, high = max(float(lo[0]), -sys.float_info.max) / 2, min(float(hi[0]), sys.float_info.max) / 2
        scaled = F.floor((v["d"] / 2 - F.lit(low)) / F.lit(high - low) * F.lit(float(BINS - 2))).cast("int") + 1
        inner = F.least(F.greatest(scaled, F.lit(1)), F.lit(BINS - 2))
        b = F.when(v["d"] == float("-inf"), 0).when(v["d"] == float("inf"), BINS - 1).otherwise(inner)
        parts.append(F.when(_between(i, lo, hi), F.struct(F.lit(k).alias("k"), b.alias("b"), v.alias("v"))))
    hist = (
        data.select(F.explode(F.filter(F.array(*parts), lambda s: s.isNotNull())).alias("s"))
        .groupBy(F.col("s.k").alias("k"), F.col("s.b").alias("b"))
        .agg(F.count("*").alias("n"), F.min("s.v").alias("lo"), F.max("s.v").alias("hi"))
        .collect()
    )
    bins: dict[int, list] = {}
    for row in hist:
        bins.setdefault(row["k"], []).append((row["b"], row["n"], tuple(row["lo"]), tuple(row["hi"])))
    for t in targets:
        need = t.rank - t.below
        below = 0
        for _, n, blo, bhi in sorted(bins.get(keys[t.key], [])):
            if below + n > need:
                t.lo, t.hi = blo, bhi
                t.below += below
                t.size = n
                break
            below += n


def _interpolation_ranks(probs: list[float]):
    def ranks(m: int) -> list[int]:
        out: list[int] = []
        for p in probs:
            pos = p * (m - 1)
            out += [math.floor(pos), min(math.floor(pos) + 1, m - 1)]
        return out

    return ranks


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Interpolated quantiles per column; None for a column without values."""
    found_counts, stats = order_statistics(df, {c: _interpolation_ranks(probs) for c in columns})
    out: dict[str, list[float | None]] = {}
    for c in columns:
        m = found_counts[c]
        vals: list[float | None] = []
        for p in probs:
            if not m:
                vals.append(None)
                continue
            pos = p * (m - 1)
            lo_r = math.floor(pos)
            hi_r = min(lo_r + 1, m - 1)
            a, b = float(stats[(c, lo_r)]), float(stats[(c, hi_r)])
            vals.append(a if a == b else a + (pos - lo_r) * (b - a))
        out[c] = vals
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], relative_error: float) -> dict[str, list[float | None]]:
    """Sketch quantiles (Greenwald-Khanna) for all columns in one aggregate.

    Each value is a value of the column whose rank is within
    ``relative_error * m`` of the wanted rank. NaN is skipped like NULL.
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    data = _masked(df, columns)
    row = data.agg(
        *[F.percentile_approx(F.col(f"v{i}")["d"], list(probs), accuracy).alias(f"q{i}") for i in range(len(columns))]
    ).collect()[0]
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(columns)}
