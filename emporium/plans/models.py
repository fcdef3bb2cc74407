"""Learned models over curated orders: late-delivery risk at purchase time.

Features use only what is known when the order is placed: purchase time,
the promised delivery window, the items (count, price, freight, weight,
photos, sellers, categories) and the payments (value, instalments, methods).
The delivery date is used only for the label.  Training and scoring are
Spark ML pipelines, so both run distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import days_between, norm_category, norm_lower
from emporium.operators.curation import delivered_orders
from emporium.plans.delivery import DELIVERED_AT, PROMISED_AT

SPLIT_AT = "2023-07-01 00:00:00"

FEATURES = [
    "promised_days", "purchase_hour", "purchase_dow", "purchase_month",
    "item_rows", "price_sum", "freight_sum", "freight_share", "weight_sum", "photos_sum",
    "sellers", "categories", "paid", "payment_rows", "max_installments",
    "uses_boleto", "uses_voucher", "uses_card",
]


def order_features(orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per curated order with purchase-time features (NULLs as 0) and the columns to ``keep``."""
    prod = products.select(
        "product_id", "product_weight_g", "product_photos_qty", norm_category().alias("product_category")
    )
    per_items = (
        items.join(prod, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").cast("double").alias("price_sum"),
            F.sum("freight_value").cast("double").alias("freight_sum"),
            F.sum("product_weight_g").cast("double").alias("weight_sum"),
            F.sum("product_photos_qty").cast("double").alias("photos_sum"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("product_category").alias("categories"),
        )
    )
    method = norm_lower("payment_type")
    per_pay = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("double").alias("paid"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.max("payment_installments").alias("max_installments"),
        F.max((method == "boleto").cast("int")).alias("uses_boleto"),
        F.max((method == "voucher").cast("int")).alias("uses_voucher"),
        F.max((method == "credit_card").cast("int")).alias("uses_card"),
    )
    base = orders.select(
        "order_id",
        *keep,
        "order_purchase_timestamp",
        DELIVERED_AT,
        PROMISED_AT,
        days_between("order_purchase_timestamp", PROMISED_AT).alias("promised_days"),
        F.hour("order_purchase_timestamp").alias("purchase_hour"),
        F.dayofweek("order_purchase_timestamp").alias("purchase_dow"),
        F.month("order_purchase_timestamp").alias("purchase_month"),
    )
    feats = base.join(per_items, "order_id", "left").join(per_pay, "order_id", "left")
    feats = feats.withColumn(
        "freight_share", F.try_divide("freight_sum", F.col("price_sum") + F.col("freight_sum"))
    )
    return feats.fillna(0, subset=FEATURES)


def late_delivery_model(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    model_path: str | None = None,
    split_at: str = SPLIT_AT,
) -> tuple[DataFrame, float]:
    """Train on labelled delivered orders bought before ``split_at``, score those after.

    Returns ``(scores, holdout_auc)`` with scores ``order_id, late_probability``.
    The fitted pipeline is saved to ``model_path`` when given.
    """
    labelled = (
        order_features(delivered_orders(orders), items, payments, products)
        .where(F.col(DELIVERED_AT).isNotNull() & F.col(PROMISED_AT).isNotNull())
        .withColumn("label", (F.col(DELIVERED_AT) > F.col(PROMISED_AT)).cast("double"))
        .checkpoint()  # fitting, measuring and scoring all read it
    )
    split = F.lit(split_at).cast("timestamp_ntz")
    train = labelled.where(F.col("order_purchase_timestamp") < split)
    test = labelled.where(F.col("order_purchase_timestamp") >= split)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).withColumn("late_probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="late_probability", metricName="areaUnderROC"
    ).evaluate(scored)
    return scored.select("order_id", "late_probability"), auc


def load_late_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# --- Repeat buyers -----------------------------------------------------------

REPEAT_WINDOW_DAYS = 180
REPEAT_FEATURES = [
    "first_value", "first_items", "first_freight", "first_categories", "first_installments",
    "first_uses_voucher", "first_uses_boleto", "first_promised_days", "first_month", "first_dow",
]


def repeat_buyer_model(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    model_path: str | None = None,
    split_at: str = "2022-10-01 00:00:00",
) -> tuple[DataFrame, float]:
    """Will a person place another delivered order within 180 days of their first?

    Features come from the first delivered order and the number of accounts
    the person holds.  Persons whose first
    order is too recent to have a full 180-day follow-up are scored but not
    used for training or evaluation.  Train on first orders before
    ``split_at``; the AUC is measured on later first orders with full follow-up.
    Returns ``(scores, holdout_auc)`` with ``customer_unique_id,
    repeat_probability, label`` (label NULL without full follow-up).
    """
    delivered = delivered_orders(orders).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    person = Window.partitionBy("customer_unique_id")
    in_turn = person.orderBy(F.col("order_purchase_timestamp").asc_nulls_last(), "order_id")
    firsts = (
        delivered.withColumn("next_at", F.lead("order_purchase_timestamp").over(in_turn))
        .withColumn("last_at", F.max("order_purchase_timestamp").over(person))
        .withColumn("_turn", F.row_number().over(in_turn))
        .where(F.col("_turn") == 1)
    )
    first = order_features(firsts, items, payments, products, ["customer_unique_id", "next_at", "last_at"]).select(
        "customer_unique_id",
        "next_at",
        "last_at",
        F.col("order_purchase_timestamp").alias("t1"),
        F.col("paid").alias("first_value"),
        F.col("item_rows").alias("first_items"),
        F.col("freight_sum").alias("first_freight"),
        F.col("categories").alias("first_categories"),
        F.col("max_installments").alias("first_installments"),
        F.col("uses_voucher").alias("first_uses_voucher"),
        F.col("uses_boleto").alias("first_uses_boleto"),
        F.col("promised_days").alias("first_promised_days"),
        F.col("purchase_month").alias("first_month"),
        F.col("purchase_dow").alias("first_dow"),
    )
    first = first.fillna(0, subset=REPEAT_FEATURES).checkpoint()  # fitting, measuring and scoring all read it
    horizon = first.agg(F.max("last_at")).scalar()
    observed = days_between("t1", horizon) >= REPEAT_WINDOW_DAYS
    again = F.coalesce(days_between("t1", "next_at") <= REPEAT_WINDOW_DAYS, F.lit(False))
    data = first.withColumn("label", F.when(observed, again.cast("double")))
    split = F.lit(split_at).cast("timestamp_ntz")
    train = data.where(F.col("label").isNotNull() & (F.col("t1") < split))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REPEAT_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=11),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data).withColumn("repeat_probability", vector_to_array("probability")[1])
    holdout = scored.where(F.col("label").isNotNull() & (F.col("t1") >= split))
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="repeat_probability", metricName="areaUnderROC"
    ).evaluate(holdout)
    return scored.select("customer_unique_id", "repeat_probability", "label"), auc


# --- Forecast ------------------------------------------------------------------


def monthly_revenue_forecast(
    orders: DataFrame, items: DataFrame, products: DataFrame, horizon: int = 3
) -> DataFrame:
    """Delivered item revenue per category for the next ``horizon`` months.

    Per category that ever sold, a least-squares line through all months from
    the first to the last sale of any category (months without sales count as
    0), computed from grouped sums so each category is one aggregate, and
    extended past the last month; forecasts are floored at 0.
    ``fitted_months`` says how many months the line rests on.
    """
    month_idx = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    sales = (
        delivered_orders(orders)
        .select("order_id", month_idx.alias("m"))
        .join(items, "order_id")
        .join(products.select("product_id", norm_category().alias("product_category")), "product_id")
        .groupBy("product_category", "m")
        .agg(F.sum("price").cast("double").alias("y"))
    )
    last, first_m = sales.agg(F.max("m")).scalar(), sales.agg(F.min("m")).scalar()
    # Months without sales are zeros: sums over the full span use the known count of months.
    t = (F.col("m") - first_m).cast("double")
    stats = sales.groupBy("product_category").agg(
        F.sum(t * F.col("y")).alias("sty"),
        F.sum("y").alias("sy"),
        F.count(F.lit(1)).alias("active"),
    ).withColumn("months", last - first_m + 1)
    n = F.col("months").cast("double")
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    # One month alone gives a level line.
    slope = F.coalesce(F.try_divide(n * F.col("sty") - st * F.col("sy"), n * stt - st * st), F.lit(0.0))
    intercept = (F.col("sy") - slope * st) / n
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    fc = stats.select("product_category", "active", "months", slope.alias("b"), intercept.alias("a"), steps)
    target = F.col("step") + F.col("months") - 1
    month_no = last + F.col("step")
    return fc.select(
        "product_category",
        F.format_string("%04d-%02d", F.call_function("div", month_no, F.lit(12)), F.pmod(month_no, F.lit(12)) + 1).alias("forecast_month"),
        F.greatest(F.col("a") + F.col("b") * target, F.lit(0.0)).cast("decimal(38,2)").alias("forecast_revenue"),
        F.col("months").cast("int").alias("fitted_months"),
        F.col("active").cast("int").alias("months_with_sales"),
    )


# --- Clusters ----------------------------------------------------------------


def customer_clusters(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    k: int = 4,
    seed: int = 5,
) -> DataFrame:
    """Persons grouped into ``k`` behaviour clusters by k-means on standardised features.

    Features: days since last order, delivered orders, money paid, distinct
    categories bought, voucher share of payment rows and mean instalments.
    Returns ``customer_unique_id, cluster`` and the features.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    delivered = delivered_orders(orders).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    method = norm_lower("payment_type")
    pay = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("double").alias("paid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum((method == "voucher").cast("int")).alias("vouchers"),
        F.sum("payment_installments").alias("installments"),
    )
    cats = (
        items.join(products.select("product_id", norm_category().alias("c")), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("c").alias("bought"))
    )
    per_person = (
        delivered.join(pay, "order_id", "left")
        .join(cats, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("monetary"),
            F.max("order_purchase_timestamp").alias("_last"),
            (F.coalesce(F.sum("vouchers"), F.lit(0)) / F.greatest(F.coalesce(F.sum("rows"), F.lit(0)), F.lit(1))).alias("voucher_share"),
            (F.coalesce(F.sum("installments"), F.lit(0)) / F.greatest(F.coalesce(F.sum("rows"), F.lit(0)), F.lit(1))).alias("mean_installments"),
            F.size(F.array_distinct(F.flatten(F.collect_set("bought")))).cast("double").alias("categories"),
        )
        .checkpoint()  # scaling, clustering and labelling all read it
    )
    ref = per_person.agg(F.max("_last")).scalar()
    cols = ["recency_days", "frequency", "monetary", "categories", "voucher_share", "mean_installments"]
    data = per_person.withColumn("recency_days", days_between("_last", ref)).fillna(0.0, subset=cols)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select("customer_unique_id", F.col("cluster").cast("int"), *cols)
