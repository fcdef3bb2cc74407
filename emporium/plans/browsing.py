"""Visits to the web shop, and the marketing channels that lead to orders.

A single account, such as a crawler's, may hold a large part of all events.
Events are therefore handled per account and span of time; only summaries whose
number per account is bounded by the calendar meet in one place.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, norm_lower
from emporium.functions.sql_text import with_curated
from emporium.plans.sales import paid_delivered_orders

BREAK = timedelta(minutes=30)
REACH_DAYS = 30


def page_events(site_events: DataFrame) -> DataFrame:
    """One row per event of a signed-in account, type and channel trimmed and lower-cased."""
    return (
        site_events.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["event_id"])
        .withColumns({"event_type": norm_lower("event_type"), "channel": norm_lower("channel")})
    )


def _starts(group: list[str], begin: str, end: str) -> Column:
    """Start of the visit that each row belongs to, within ``group``."""
    ordered = Window.partitionBy(*group).orderBy(begin)
    begins = F.coalesce(F.col(begin) > F.lag(end).over(ordered) + F.lit(BREAK), F.lit(True))
    return F.when(begins, F.col(begin))


def _with_visit_start(events: DataFrame) -> DataFrame:
    """Add ``visit_start``: visits are found per day first, then joined over midnight.

    A day has at most 48 visits of an account, so the second step is small.
    """
    day = ["customer_id", "day"]
    dated = events.withColumn("day", F.col("event_time").cast("date"))
    parts = dated.withColumn("_new", _starts(day, "event_time", "event_time")).withColumn(
        "part_start", F.max("_new").over(Window.partitionBy(*day).orderBy("event_time"))
    )
    spans = parts.groupBy("customer_id", "part_start").agg(F.max("event_time").alias("part_end"))
    visits = spans.withColumn("_new", _starts(["customer_id"], "part_start", "part_end")).select(
        "customer_id",
        "part_start",
        F.max("_new").over(Window.partitionBy("customer_id").orderBy("part_start")).alias("visit_start"),
    )
    return parts.join(visits, ["customer_id", "part_start"])


def _hour(ts: Column | str) -> Column:
    """Hours since 1970 on the local clock."""
    return F.unix_date(F.col(ts).cast("date") if isinstance(ts, str) else ts.cast("date")) * 24 + F.hour(ts)


def browsing_sessions(site_events: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One row per visit of a signed-in account.

    An event more than 30 minutes after the previous one starts a new visit.
    ``ordered`` says whether the account placed an order, of any status, from
    the visit's start to 30 minutes after its end.  Visits and orders meet by
    account and hour, where an account has three visits at most.
    """
    kind = F.col("event_type")
    visits = (
        _with_visit_start(page_events(site_events))
        .groupBy("customer_id", "visit_start")
        .agg(
            F.max("event_time").alias("visit_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(F.when(kind == "view", F.col("product_id"))).alias("products_viewed"),
            F.count_distinct(F.when(kind == "cart", F.col("product_id"))).alias("products_carted"),
            F.min(F.when(F.col("channel").isNotNull(), F.struct("event_time", "channel")))["channel"].alias("channel"),
        )
    )
    until = F.col("visit_end") + F.lit(BREAK)
    purchases = shop_orders.select("customer_id", F.col("order_purchase_timestamp").alias("bought")).distinct()
    buying = (
        visits.select("customer_id", "visit_start", until.alias("until"))
        .withColumn("hour", F.explode(F.sequence(_hour("visit_start"), _hour(F.col("until")))))
        .join(purchases.withColumn("hour", _hour("bought")), ["customer_id", "hour"])
        .where(F.col("bought").between(F.col("visit_start"), F.col("until")))
        .select("customer_id", "visit_start", F.lit(True).alias("ordered"))
        .distinct()
    )
    return visits.join(buying, ["customer_id", "visit_start"], "left").withColumn("ordered", F.coalesce("ordered", F.lit(False)))


def _touches(orders: DataFrame, site_events: DataFrame) -> DataFrame:
    """Rows (order_id, channel, touched_at): each channel's last touch in the 30 days before an order.

    Time is cut into blocks of 30 days.  A touch counts in its own block and the
    next one; there, a running maximum per account and channel meets each order.
    """
    block = F.floor(F.unix_date(F.col("at").cast("date")) / REACH_DAYS)
    key = ["customer_id", "channel", "block"]
    touches = (
        site_events.where("customer_id is not null and channel is not null")
        .select("customer_id", norm_lower("channel").alias("channel"), F.col("event_time").alias("at"))
        .distinct()
        .withColumn("block", F.explode(F.array(block, block + 1)))
    )
    asked = (
        orders.where("customer_id is not null")
        .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
        .withColumn("block", block)
        .join(touches.select(*key).distinct(), ["customer_id", "block"])
    )
    so_far = Window.partitionBy(*key).orderBy("at")  # rows of the same moment see each other
    both = touches.withColumn("touched", F.col("at")).unionByName(asked, allowMissingColumns=True)
    return (
        both.withColumn("touched_at", F.max("touched").over(so_far))
        .where(F.col("order_id").isNotNull() & (F.col("touched_at") >= F.col("at") - F.lit(timedelta(days=REACH_DAYS))))
        .select("order_id", "channel", "touched_at")
    )


def channel_attribution(orders: DataFrame, payments: DataFrame, site_events: DataFrame) -> DataFrame:
    """Money of delivered orders per marketing channel that touched their buyers before.

    ``last_touch_revenue`` goes to the latest touch (on equal times to the first
    channel by name), ``shared_revenue`` evenly to all channels of an order.
    Orders without touches count for the NULL channel.
    """
    paid = paid_delivered_orders(orders, payments).where(F.col("paid").isNotNull())
    reached = (
        _touches(paid, site_events)
        .groupBy("order_id")
        .agg(F.max("touched_at").alias("latest"), F.collect_list(F.struct("touched_at", "channel")).alias("touches"))
        .select(
            "order_id",
            F.col("touches.channel").alias("channels"),
            F.array_min(F.filter("touches", lambda t: t["touched_at"] == F.col("latest")))["channel"].alias("last_channel"),
        )
    )
    shares = (
        paid.join(reached, "order_id", "left")
        .withColumn("n", F.coalesce(F.array_size("channels"), F.lit(1)))
        .select("paid", "n", "last_channel", F.explode_outer("channels").alias("channel"))
        .groupBy("channel", "n")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.when(F.col("channel").eqNullSafe(F.col("last_channel")), F.col("paid"))).alias("last"),
            F.sum("paid").alias("all"),
        )
    )
    return shares.groupBy("channel").agg(
        F.sum("orders").alias("touched_orders"),
        F.coalesce(F.sum("last"), F.lit(0)).cast(MONEY).alias("last_touch_revenue"),
        F.sum(F.col("all").cast("double") / F.col("n")).alias("shared_revenue"),
    )


BROWSING_SESSIONS_SQL = """
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, customer_id, event_time, product_id,
           lower(trim(event_type)) AS kind, lower(trim(channel)) AS channel
    FROM site_events WHERE customer_id IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
    FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY customer_id ORDER BY event_time, fresh DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked
),
visits AS (
    SELECT customer_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
           count(DISTINCT product_id) FILTER (kind = 'view') AS products_viewed,
           count(DISTINCT product_id) FILTER (kind = 'cart') AS products_carted,
           first(channel ORDER BY event_time, channel) FILTER (channel IS NOT NULL) AS channel
    FROM numbered GROUP BY customer_id, visit
)
SELECT *, EXISTS (
    SELECT 1 FROM shop_orders o WHERE o.customer_id = v.customer_id
    AND o.order_purchase_timestamp >= v.visit_start AND o.order_purchase_timestamp <= v.visit_end + INTERVAL 30 MINUTE
) AS ordered FROM visits v
"""

CHANNEL_ATTRIBUTION_SQL = with_curated(""",
valued AS (
    SELECT d.order_id, d.customer_id, d.order_purchase_timestamp AS at, sum(payment_value) AS value
    FROM delivered d JOIN payments USING (order_id) GROUP BY ALL HAVING sum(payment_value) IS NOT NULL
),
touches AS (
    SELECT v.order_id, v.value, lower(trim(e.channel)) AS channel, max(e.event_time) AS touched
    FROM valued v LEFT JOIN site_events e ON e.customer_id = v.customer_id AND e.channel IS NOT NULL
     AND e.event_time BETWEEN v.at - INTERVAL 30 DAY AND v.at
    GROUP BY ALL
),
shared AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS k,
           row_number() OVER (PARTITION BY order_id ORDER BY touched DESC, channel) AS place
    FROM touches
)
SELECT channel, count(*) AS touched_orders,
       CAST(coalesce(sum(value) FILTER (place = 1), 0) AS DECIMAL(38,2)) AS last_touch_revenue,
       fsum(CAST(value AS DOUBLE) / k) AS shared_revenue
FROM shared GROUP BY channel
""")
