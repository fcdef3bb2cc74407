import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from emporium.functions.measures import norm_city, one_row, pct, ratio


def exact_round(a: Decimal, b: Decimal) -> Decimal | None:
    if b == 0:
        return None
    q = Fraction(a) / Fraction(b)
    sign = -1 if q < 0 else 1
    cents = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return Decimal(sign * cents) / 100 if cents else Decimal("0.00")


def test_ratio_matches_exact_fractions_including_ties(spark):
    rnd = random.Random(7)
    pairs = [(Decimal("1.005"), Decimal("1")), (Decimal("499.96"), Decimal("100000.00")), (Decimal("-0.005"), Decimal("1"))]
    pairs += [(Decimal("2.5"), Decimal("-200")), (Decimal("0"), Decimal("3")), (Decimal("81.01"), Decimal("2"))]
    for _ in range(400):
        b = Decimal(rnd.randint(1, 100000)) / 100 * rnd.choice([1, -1])
        a = Decimal(rnd.randint(-10**9, 10**9)) / 100
        pairs.append((a, b))
    for _ in range(200):
        odd_cents = Decimal(2 * rnd.randint(-10**6, 10**6) + 1) / 100
        pairs.append((odd_cents, Decimal(rnd.choice([2, 8, 20, 200]))))
    df = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    got = df.select("a", "b", ratio("a", "b").alias("r")).collect()
    for row in got:
        want = exact_round(row.a, row.b)
        assert row.r == want, (row.a, row.b, row.r, want)


def test_ratio_of_zero_or_null_divisor_is_null(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), None)], "a decimal(18,2), b decimal(18,2)")
    assert [r.r for r in df.select(ratio("a", "b").alias("r")).collect()] == [None, None]


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (-1, 8)], "a bigint, b bigint")
    got = [r.p for r in df.select(pct("a", "b").alias("p")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("-12.50")]


def test_city_folding(spark):
    df = spark.createDataFrame([("  São   Paulo ",), ("SÃO PAULO",), (None,)], "customer_city string")
    got = [r.c for r in df.select(norm_city().alias("c")).collect()]
    assert got == ["são paulo", "são paulo", None]


def test_one_row_keeps_nulls_and_zeros(spark):
    a = spark.createDataFrame([(None,)], "x decimal(18,2)")
    b = spark.range(0).agg(F.count(F.lit(1)).alias("n"))
    row = one_row(a, b).collect()[0]
    assert row.x is None and row.n == 0
