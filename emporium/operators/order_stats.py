"""Exact order statistics (k-th smallest values) per group, without sorting whole groups.

A median or a quintile boundary is the k-th smallest value of a group, with
``k = ceil(num * n / den)``.  Ranking a whole group in one window would put
the group in one task, and one group may hold a third of all rows.  Instead:

1. a mergeable quantile sketch (``percentile_approx``, partial aggregation)
   brackets each target rank with two values ``lo <= hi``;
2. one counting pass gives, per group and target, the rows below ``lo`` and
   the rows inside the bracket, so the exact rank inside the bracket is known;
3. only rows inside a bracket are ranked, which is a small slice of a group.

When a bracket misses its rank (the sketch guarantee failed), that target
falls back to ranking its whole group, so the answer is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ceil_rank(n: Column, num: int, den: int) -> Column:
    """``ceil(num * n / den)`` in integer arithmetic."""
    return F.call_function("div", n * num + (den - 1), F.lit(den)).cast("bigint")


def join_groups(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Join on group columns where NULL matches NULL, keeping one copy of each key column.

    ``<=>`` keys stay equi-join keys, so Spark still plans a hash or
    sort-merge join on them.  ``broadcast_right`` is for a right side the
    caller knows to be small.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in key], *[c for c in right.columns if c not in key]
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in key])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in key])


def _probes(fractions: Sequence[tuple[int, int]], accuracy: int) -> list[float]:
    slack = 2.0 / accuracy
    probes: list[float] = []
    for num, den in fractions:
        q = num / den
        probes += [max(0.0, q - slack), min(1.0, q + slack)]
    return probes


def kth_smallest(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Sequence[tuple[int, int]],
    accuracy: int = 10_000,
    few_groups: bool = False,
) -> DataFrame:
    """Per group, the ``ceil(num/den * n)``-th smallest non-null ``value`` for each fraction.

    Returns one row per group with ``n`` (non-null values) and one column
    ``q{j}`` per fraction.  Without groups the result is one row and the
    bracket figures travel as scalar subqueries.  With groups, the bracket
    table has one row per group and fraction; it is broadcast when the caller
    vouches for a small bounded number of groups (``few_groups``, e.g.
    calendar months), else Spark chooses the join and adaptive execution
    splits skewed groups.  A NULL group key is a group like any other.
    """
    if not groups:
        return _kth_smallest_global(df, value, fractions, accuracy)
    key = list(groups)
    vals = df.select(*key, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    sketch = vals.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", _probes(fractions, accuracy), accuracy).alias("_probe"),
    )
    targets = [
        F.struct(
            F.lit(j).alias("j"),
            _ceil_rank(F.col("n"), num, den).alias("k"),
            F.col("_probe")[2 * j].alias("lo"),
            F.col("_probe")[2 * j + 1].alias("hi"),
        )
        for j, (num, den) in enumerate(fractions)
    ]
    stats = sketch.select(*key, F.explode(F.array(*targets)).alias("t")).select(*key, "t.*")

    in_bracket = (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    counted = (
        join_groups(vals, stats, key, broadcast_right=few_groups)
        .groupBy(*key, "j", "k", "lo", "hi")
        .agg(
            F.count(F.when(F.col("_v") < F.col("lo"), 1)).alias("below"),
            F.count(F.when(in_bracket, 1)).alias("inside"),
        )
    )
    rank_in = F.col("k") - F.col("below")
    bracket = counted.withColumn("ok", (rank_in >= 1) & (rank_in <= F.col("inside")))
    kept = (
        join_groups(vals, bracket, key, broadcast_right=few_groups)
        .where(~F.col("ok") | in_bracket)
        .withColumn("_target", F.when(F.col("ok"), rank_in).otherwise(F.col("k")))
    )
    # Equal values are counted first, so ties of any number are one row in the running sum.
    order = Window.partitionBy(*key, "j").orderBy("_v")
    picked = (
        kept.groupBy(*key, "j", "_target", "_v")
        .agg(F.count(F.lit(1)).alias("_same"))
        .withColumn("_r", F.sum("_same").over(order))
        .where((F.col("_r") >= F.col("_target")) & (F.col("_r") - F.col("_same") < F.col("_target")))
        .groupBy(*key)
        .pivot("j", list(range(len(fractions))))
        .agg(F.first("_v"))
    )
    for j in range(len(fractions)):
        picked = picked.withColumnRenamed(str(j), f"q{j}")
    return join_groups(sketch.select(*key, "n"), picked, key, "left")


def global_kth_smallest(
    df: DataFrame, value: str, fractions: Sequence[tuple[int, int]], accuracy: int = 10_000
) -> tuple[int, list]:
    """The ``ceil(num/den * n)``-th smallest non-null ``value`` of the whole frame, per fraction.

    Three small jobs: a sketch, bracket counts, and a running count over the
    distinct values inside the brackets.  Only a few numbers reach the driver.
    """
    vals = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    row = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", _probes(fractions, accuracy), accuracy).alias("p"),
    ).first()
    n, probes = row["n"], row["p"]
    if n == 0:
        return 0, [None] * len(fractions)
    ks = [-(-num * n // den) for num, den in fractions]
    los, his = probes[0::2], probes[1::2]
    counts = vals.agg(
        *[F.count(F.when(F.col("_v") < F.lit(lo), 1)).alias(f"b{j}") for j, lo in enumerate(los)],
        *[
            F.count(F.when((F.col("_v") >= F.lit(lo)) & (F.col("_v") <= F.lit(hi)), 1)).alias(f"i{j}")
            for j, (lo, hi) in enumerate(zip(los, his))
        ],
    ).first()
    members, targets = [], []
    for j, k in enumerate(ks):
        rank_in = k - counts[f"b{j}"]
        if 1 <= rank_in <= counts[f"i{j}"]:
            members.append(F.when((F.col("_v") >= F.lit(los[j])) & (F.col("_v") <= F.lit(his[j])), F.lit(j)))
            targets.append(rank_in)
        else:
            members.append(F.lit(j))
            targets.append(k)
    kept = vals.select("_v", F.explode(F.array_compact(F.array(*members))).alias("j"))
    same = kept.groupBy("j", "_v").agg(F.count(F.lit(1)).alias("_same"))
    ranked = same.withColumn("_r", F.sum("_same").over(Window.partitionBy("j").orderBy("_v")))
    wanted = F.element_at(F.array(*[F.lit(t) for t in targets]), F.col("j") + 1)
    picked = ranked.where((F.col("_r") >= wanted) & (F.col("_r") - F.col("_same") < wanted)).agg(
        *[F.max(F.when(F.col("j") == j, F.col("_v"))).alias(f"q{j}") for j in range(len(fractions))]
    ).first()
    return n, [picked[f"q{j}"] for j in range(len(fractions))]


def _kth_smallest_global(
    df: DataFrame, value: str, fractions: Sequence[tuple[int, int]], accuracy: int
) -> DataFrame:
    n, values = global_kth_smallest(df, value, fractions, accuracy)
    schema = df.select(F.col(value).alias("v")).schema["v"].dataType
    return df.sparkSession.range(1).select(
        F.lit(n).cast("bigint").alias("n"),
        *[F.lit(v).cast(schema).alias(f"q{j}") for j, v in enumerate(values)],
    )
