"""What buyers experience: seller scorecards and the words of complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import cond_count, pct, ratio
from emporium.functions.sql_text import pct_sql, ratio_sql, with_curated
from emporium.operators.curation import DELIVERED
from emporium.plans.delivery import DELIVERED_AT, late


def _low() -> Column:
    return F.col("review_score").isin(1, 2)


def _high() -> Column:
    return F.col("review_score").isin(4, 5)


def unique_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews without copies: one row per ``review_id``."""
    return order_reviews.dropDuplicates(["review_id"])


def seller_scorecard(orders: DataFrame, items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Per seller: orders, canceled and late shares, reviews, mean score and share of low scores.

    An order, with its reviews, counts for every seller among its items.
    Reviews are summed per order first, so each join meets one row per order.
    """
    scores = (
        unique_reviews(order_reviews)
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"), cond_count(_low()).alias("low"))
    )
    arrived = (F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull()
    facts = orders.select(
        "order_id",
        (F.col("order_status") == "canceled").alias("canceled"),
        arrived.alias("arrived"),
        (arrived & late()).alias("late"),
    ).join(scores, "order_id", "left")
    return (
        items.select("order_id", "seller_id")
        .dropDuplicates()
        .join(facts, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            *[cond_count(F.col(c)).alias(c) for c in ("canceled", "arrived", "late")],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reviews", "score", "low")],
        )
        .select(
            "seller_id",
            "total_orders",
            pct("canceled", "total_orders").alias("canceled_percentage"),
            pct("late", "arrived").alias("late_percentage"),
            "reviews",
            ratio("score", "reviews").alias("avg_review_score"),
            pct("low", "reviews").alias("low_review_percentage"),
        )
    )


def complaint_words(order_reviews: DataFrame) -> DataFrame:
    """Words of review comments by how much they tell unhappy buyers (1, 2) from happy ones (4, 5).

    A word counts once per review.  ``log_odds`` is the difference of the
    smoothed log odds of meeting the word in a low and in a high review.
    """
    told = unique_reviews(order_reviews).where(F.col("review_comment").isNotNull() & (_low() | _high()))
    counts = cond_count(_low()).alias("low_reviews"), cond_count(_high()).alias("high_reviews")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    totals = told.agg(*counts)

    def log_odds(column: str):
        total = totals.select(column).scalar()
        return F.log((F.col(column) + 0.5) / (total - F.col(column) + 0.5))

    return (
        told.select("review_score", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(*counts)
        .withColumn("log_odds", log_odds("low_reviews") - log_odds("high_reviews"))
        .orderBy(F.desc("log_odds"), "word")
    )


SELLER_SCORECARD_SQL = with_curated(f""",
scores AS (SELECT DISTINCT ON (review_id) * FROM order_reviews),
per_order AS (
    SELECT order_id, count(review_score) AS n, sum(review_score) AS s, count(*) FILTER (review_score <= 2) AS low
    FROM scores GROUP BY order_id
),
facts AS (
    SELECT s.seller_id, coalesce(n, 0) AS n, coalesce(s, 0) AS s, coalesce(low, 0) AS low,
           coalesce(order_status = 'canceled', false) AS gone,
           coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL, false) AS arrived,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items) s
    JOIN clean_orders USING (order_id) LEFT JOIN per_order USING (order_id)
),
sums AS (
    SELECT seller_id, count(*) AS total_orders, count(*) FILTER (gone) AS gone, count(*) FILTER (arrived) AS arrived,
           count(*) FILTER (arrived AND late) AS late, CAST(sum(n) AS BIGINT) AS reviews, sum(s) AS score, sum(low) AS low
    FROM facts GROUP BY seller_id
)
SELECT seller_id, total_orders, {pct_sql("gone", "total_orders")} AS canceled_percentage,
       {pct_sql("late", "arrived")} AS late_percentage, reviews,
       {ratio_sql("score", "reviews")} AS avg_review_score, {pct_sql("low", "reviews")} AS low_review_percentage
FROM sums
""")

COMPLAINT_WORDS_SQL = r"""
WITH told AS (
    SELECT DISTINCT ON (review_id) review_id, review_score <= 2 AS low, review_comment FROM order_reviews
    WHERE review_comment IS NOT NULL AND review_score IN (1, 2, 4, 5)
),
totals AS (SELECT count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h FROM told),
words AS (SELECT DISTINCT review_id, low, lower(unnest(regexp_extract_all(review_comment, '[\p{L}\p{M}]+'))) AS word FROM told),
counts AS (SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews FROM words GROUP BY word)
SELECT word, low_reviews, high_reviews,
       ln((low_reviews + 0.5) / (l - low_reviews + 0.5)) - ln((high_reviews + 0.5) / (h - high_reviews + 0.5)) AS log_odds
FROM counts, totals
"""
