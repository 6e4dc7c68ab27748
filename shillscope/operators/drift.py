"""How far the values of each day have moved from those of a reference period.

The reference values of a feature are cut into ten bins at exact tenths; a day's population
stability index (PSI) compares the shares of its rows in these bins, and of missing values.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shillscope.operators.ordering import prefix_sums

BINS = 10
#: A bin's share counts as this much at least.
LEAST_SHARE = 0.0001


def number(name: str) -> Column:
    """A column as double, NULL where it isn't a number."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def by_feature(rows: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """One row per row and feature: feature and its value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), number(f).alias("value")) for f in features])
    return rows.select(*keep, F.inline(pairs))


def bin_edges(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, e1 to e9: the smallest values with at least that many tenths of all known ones at or below them.

    All values are sorted over range partitions.
    """
    counts = by_feature(rows, features).filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = prefix_sums(counts, [F.asc("feature"), F.asc("value")], ["n"])
    # One row per feature; the running sums go on from one feature to the next.
    sizes = ranked.groupBy("feature").agg(F.min("n_before").alias("start"), F.sum("n").alias("size"))
    placed = ranked.join(F.broadcast(sizes), "feature")
    first = F.expr(f"(n_before - start) * {BINS} div size + 1").alias("first")
    last = F.expr(f"least((n_before - start + n) * {BINS} div size, {BINS - 1})").alias("last")
    ends = placed.select("feature", "value", first, last).filter("first <= last")
    tenths = ends.select("feature", "value", F.explode(F.sequence("first", "last")).alias("k"))
    return tenths.groupBy("feature").agg(*[F.max(F.when(F.col("k") == k, F.col("value"))).alias(f"e{k}") for k in range(1, BINS)])


def binned_counts(rows: DataFrame, features: list[str], edges: DataFrame) -> DataFrame:
    """feature, day, and the number of rows in each bin: b0 to b9, and ``missing``."""
    # One row per feature.
    long = by_feature(rows, features, "day").join(F.broadcast(edges), "feature", "left")
    above = [F.coalesce((F.col("value") > F.col(f"e{k}")).cast("int"), F.lit(0)) for k in range(1, BINS)]
    placed = long.select("feature", "day", F.when(F.col("value").isNotNull(), reduce(add, above)).alias("bin"))
    each = [F.count_if(F.col("bin") == b).alias(f"b{b}") for b in range(BINS)]
    return placed.groupBy("feature", "day").agg(*each, F.count_if(F.col("bin").isNull()).alias("missing"))


def stability_index(counts: DataFrame, reference: DataFrame) -> DataFrame:
    """feature, day, transactions, missing and psi of ``counts`` against the summed ``reference``."""
    names = [*[f"b{b}" for b in range(BINS)], "missing"]
    # One row per feature.
    known = reference.groupBy("feature").agg(*[F.sum(c).alias(f"r_{c}") for c in names])
    share = lambda c, columns: F.greatest(F.col(c) / reduce(add, map(F.col, columns)), F.lit(LEAST_SHARE))
    q = {c: share(c, names) for c in names}
    p = {c: share(f"r_{c}", [f"r_{x}" for x in names]) for c in names}
    psi = reduce(add, [(q[c] - p[c]) * F.log(q[c] / p[c]) for c in names])
    return counts.join(F.broadcast(known), "feature").select("feature", "day", reduce(add, map(F.col, names)).alias("transactions"), "missing", psi.alias("psi"))
