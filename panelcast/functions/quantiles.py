"""Exact grouped quantiles with linear interpolation, without gathering a group.

A quantile lies between two order statistics. For each of them a range of
values is known that holds it, at first from the smallest to the largest value
of the group. All ranges are cut into bins at once; the counts of the bins tell
which one holds the order statistic, and its smallest and largest value are
the next range. The search ends when the order statistic is at an end of its
range, which equal values are at once. Each pass is one aggregation over the
values still in question; a task only ever holds bins.

The result equals linear interpolation between order statistics, the
definition used by NumPy's and pandas' default quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.plans.layout import join_on
from panelcast.session import cut_lineage

BINS = 4096


def quantile_table(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], probs: Sequence[float], bins: int = BINS, name: str = "column"
) -> DataFrame:
    """keys, the column's name in ``name``, ``n`` and ``q``, the quantiles in the order of ``probs``, of every column's values that aren't NULL.

    ``df`` is read several times. Values must not be NaN; groups without values have no row.
    """
    group = [*keys, name]
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("_x")) for c in columns])
    values = df.select(*keys, F.explode(pairs).alias("_v")).select(*keys, "_v.*").where("_x is not null")
    sizes = [a for c in columns for a in (F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))]
    ends = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"_n_{c}").alias("n"), F.col(f"_lo_{c}").cast("double").alias("lo"), F.col(f"_hi_{c}").cast("double").alias("hi"))
        for c in columns
    ])
    groups = cut_lineage(df.groupBy(*keys).agg(*sizes).select(*keys, F.explode(ends).alias("_e")).select(*keys, "_e.*").where("n > 0"))

    place = lambda p: F.lit(float(p)) * (F.col("n") - 1)
    ranks = F.array_distinct(F.array(*[f(place(p)).cast("bigint") for p in probs for f in (F.floor, F.ceil)]))
    state = groups.select(*group, F.explode(ranks).alias("rank"), "lo", "hi", F.lit(0).cast("bigint").alias("first"), (F.col("n") - 1).alias("last"))
    is_found = (F.col("rank") == F.col("first")) | (F.col("rank") == F.col("last")) | (F.col("lo") == F.col("hi"))
    found = []
    while True:
        found.append(state.where(is_found).select(*group, "rank", F.when(F.col("rank") == F.col("first"), F.col("lo")).otherwise(F.col("hi")).alias("value")))
        todo = state.where(~is_found)
        if todo.isEmpty():
            break
        ranges = todo.select(*group, "first", "lo", "hi").distinct()
        width = F.col("hi") - F.col("lo")
        place_in = F.when(width < float("inf"), F.floor((F.col("_x") - F.col("lo")) / width * bins)).otherwise((F.col("_x") > 0).cast("bigint"))
        held = join_on(values, ranges, group).where("_x between lo and hi").withColumn("_bin", F.least(place_in, F.lit(bins - 1)))
        counts = held.groupBy(*group, "first", "_bin").agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
        until = F.sum("_n").over(Window.partitionBy(*group, "first").orderBy("_bin")) + F.col("first")
        counts = counts.select(*group, F.col("first").alias("_range"), "lo", "hi", (until - F.col("_n")).alias("first"), (until - 1).alias("last"))
        wanted = todo.select(*group, "rank", F.col("first").alias("_range"))
        state = cut_lineage(join_on(wanted, counts, [*group, "_range"]).where("rank between first and last").drop("_range"))
    order = found[0]
    for part in found[1:]:
        order = order.union(part)
    by_rank = F.map_from_entries(F.collect_list(F.struct("rank", "value")))
    known = join_on(groups.select(*group, "n"), order.groupBy(*group).agg(by_rank.alias("_order")), group)
    at = lambda r: F.element_at("_order", r.cast("bigint"))
    between = [at(F.floor(place(p))) + (place(p) - F.floor(place(p))) * (at(F.ceil(place(p))) - at(F.floor(place(p)))) for p in probs]
    return known.select(*group, "n", F.array(*between).alias("q"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str] | None = None, bins: int = BINS
) -> DataFrame:
    """One row per group: ``keys``, ``n`` and one column per probability (NULL values ignored)."""
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    values = cut_lineage(df.select(*keys, F.col(value).cast("double").alias("_value")).where("_value is not null"))
    table = quantile_table(values, keys, ["_value"], probs, bins, name="_measure")
    return table.select(*keys, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])
