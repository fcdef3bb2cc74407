"""Products that an account has not looked at yet but is likely to look at next.

What everyone browses tells which categories lead to which.  An account's own
categories then give every related category a weight, and the products that most
accounts look at in it share that weight.  Products popular overall fill the list.

Everything is joined by category and place in its ranking.  An account that has
seen s products of a ranking needs only its first s + n places, so no ranking is
read further than the busiest account requires, and no task sees all products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import norm_lower

# Following categories kept for each category.
RELATED = 8
# Weight of the ranking over all categories; too small to pass any related product.
_OVERALL = 1e-9
# Rankings of up to this many places in all are sent to every task.
_BROADCAST_ROWS = 500_000


def looked_at(site_events: DataFrame, products: DataFrame, before: datetime) -> DataFrame:
    """Distinct (customer_id, product_id, category) of events before a moment, for known products."""
    seen = site_events.where(F.col("event_time") < F.lit(before)).where("customer_id is not null and product_id is not null")
    known = products.select("product_id", F.coalesce(norm_lower("product_category_name"), F.lit("")).alias("category"))
    return seen.select("customer_id", "product_id").distinct().join(known, "product_id")


def following_categories(interests: DataFrame, related: int = RELATED) -> DataFrame:
    """Rows (category, next, chance): how likely an account that looks at one category also looks at another product of the next.

    ``interests``: customer_id, category, seen (products).  Each account counts in
    proportion to what it has seen, however many pairs that makes.
    """
    total = F.sum("seen").over(Window.partitionBy("customer_id"))
    one = interests.withColumn("others", total - 1).where("others > 0")
    two = interests.select("customer_id", F.col("category").alias("next"), F.col("seen").alias("next_seen"))
    again = F.when(F.col("category") == F.col("next"), 1).otherwise(0)
    pairs = one.join(two, "customer_id").groupBy("category", "next").agg(F.sum(F.col("seen") * (F.col("next_seen") - again) / F.col("others")).alias("weight"))
    mine = Window.partitionBy("category")
    return (
        pairs.withColumn("chance", F.col("weight") / F.sum("weight").over(mine))
        .withColumn("place", F.row_number().over(mine.orderBy(F.desc("chance"), "next")))
        .where((F.col("place") <= related) & (F.col("chance") > 0))
        .select("category", "next", "chance")
    )


def product_recommendations(site_events: DataFrame, products: DataFrame, before: datetime, n: int = 10) -> DataFrame:
    """Rows ``customer_id, rank, product_id``: ``n`` products for each account with an event before a moment.

    No product is one that the account looked at before then.  There are fewer
    than ``n`` only if the catalogue has fewer such products.
    """
    seen = looked_at(site_events, products, before)
    interests = seen.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("seen"))
    totals = interests.groupBy("customer_id").agg(F.sum("seen").alias("seen"))
    deepest = n + (totals.agg(F.max("seen")).first()[0] or 0)

    # Places of products among all and within their category, by the accounts that looked at them.
    viewers = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"))
    known = products.select("product_id", F.coalesce(norm_lower("product_category_name"), F.lit("")).alias("category"))
    counted = known.join(viewers, "product_id", "left").fillna(0, ["viewers"])
    sums = counted.groupBy("category").agg(F.greatest(F.sum("viewers"), F.lit(1)).alias("of"))
    lists = counted.join(sums, "category").select("category", "product_id", "viewers", (F.col("viewers") / F.col("of")).alias("share"))
    lists = lists.union(counted.select(F.lit(None).cast("string"), "product_id", "viewers", F.col("viewers").cast("double")))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("viewers"), "product_id"))
    lists = lists.withColumn("place", place).where(F.col("place") <= deepest).drop("viewers")

    likely = interests.join(following_categories(interests), "category").groupBy("customer_id", F.col("next").alias("category")).agg(F.sum(F.col("seen") * F.col("chance")).alias("weight"))
    wanted = likely.join(interests, ["customer_id", "category"], "left").fillna(0, ["seen"])
    wanted = wanted.unionByName(totals.select("customer_id", F.lit(None).cast("string").alias("category"), F.lit(_OVERALL).alias("weight"), "seen"))
    # Accounts are brought together while their rows are few: what they want, and what they have seen.
    mine = wanted.withColumn("product_id", F.lit(None).cast("long")).unionByName(seen.select("customer_id", "product_id"), allowMissingColumns=True).repartition("customer_id")
    mine = mine.withColumn("place", F.explode_outer(F.when(F.col("product_id").isNull(), F.sequence(F.lit(1), (F.col("seen") + n).cast("int")))))
    if (known.select("category").distinct().count() + 1) * deepest <= _BROADCAST_ROWS:
        lists = F.broadcast(lists)
    same = F.col("w.category").eqNullSafe(F.col("l.category")) & (F.col("w.place") == F.col("l.place"))
    offers = mine.alias("w").join(lists.alias("l"), same, "left").select(
        "customer_id", F.coalesce("w.product_id", "l.product_id").alias("product_id"), (F.col("weight") * F.col("share")).alias("score"), F.col("w.product_id").isNotNull().alias("old")
    )
    new = offers.where("product_id is not null").groupBy("customer_id", "product_id").agg(F.max("score").alias("score"), F.max("old").alias("old")).where(~F.col("old"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", "product_id")
