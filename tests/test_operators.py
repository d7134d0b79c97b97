"""Distributed ordering, sequences and exact arithmetic against brute-force versions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.functions.money import exact_ratio, line_revenue, rounded_sqrt_of_ratio
from cartwheel.operators.joins import join_key_totals
from cartwheel.operators.sequences import keyed_sequence


def _rows_with_hot_key(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows belong to key 1, like a shared guest account.
        key = 1 if i % 3 == 0 else rnd.choice([2, 3, 4, 5, 6, None])
        day = rnd.choice([None, *range(20)])
        val = rnd.choice([None, Decimal("1.50"), Decimal("2.25"), Decimal(rnd.randint(0, 500)) / 100])
        rows.append((i, key, day, val))
    return rows


def test_keyed_sequence_matches_windows_with_a_hot_key(spark):
    df = spark.createDataFrame(_rows_with_hot_key(), "id long, k long, d int, v decimal(10,2)")
    got = keyed_sequence(df, "k", ["d", "id"], value="v", neighbour="d", num_partitions=6)
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last(), F.col("id"))
    expected = df.select(
        "id",
        F.row_number().over(w).alias("seq_number"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("seq_count"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_sum"),
        F.lag("d").over(w).alias("prev_d"),
        F.lead("d").over(w).alias("next_d"),
    )
    cols = ["id", "seq_number", "seq_count", "running_sum", "prev_d", "next_d"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    e = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert a == e
    # The hot key really was split over several range partitions.
    parts = df.repartitionByRange(6, "k", "d", "id").where("k = 1").select(F.spark_partition_id()).distinct().count()
    assert parts > 1


def _half_up(fr: Fraction, places: int) -> Decimal:
    exact = Fraction(fr) * 10**places
    sign = -1 if exact < 0 else 1
    n = abs(exact)
    whole = n.numerator // n.denominator
    if n - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7)),
        min_size=1,
        max_size=30,
    )
)
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs):
    rows = [(Decimal(a) / 10**6, Decimal(b) / 10**3) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(38,6), b decimal(38,6)")
    got = [r[0] for r in df.select(exact_ratio("a", "b", 2, multiplier=100)).collect()]
    want = [_half_up(Fraction(a) * 100 / Fraction(b), 2) for a, b in rows]
    assert got == want


def test_exact_ratio_exact_halves_and_zero_denominator(spark):
    rows = [(Decimal("0.125"), Decimal("1")), (Decimal("-0.125"), Decimal("1")), (Decimal("1"), Decimal("0"))]
    df = spark.createDataFrame(rows, "a decimal(38,6), b decimal(38,6)")
    assert [r[0] for r in df.select(exact_ratio("a", "b", 2)).collect()] == [Decimal("0.13"), Decimal("-0.13"), None]


def test_rounded_deviation_of_whole_gaps(spark):
    cases = [[0, 0, 0, 1], [3, 3], [1, 2, 3, 4, 5], [0, 10], [7, 7, 7, 8, 100]]
    rows = []
    for gaps in cases:
        n = len(gaps)
        rows.append((n * sum(g * g for g in gaps) - sum(gaps) ** 2, n * (n - 1)))
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(rounded_sqrt_of_ratio("num", "den")).collect()]
    want = []
    for num, den in rows:
        k = 0
        while Fraction((2 * (k + 1) - 1) ** 2, 4) <= Fraction(num, den):
            k += 1
        want.append(k)
    assert got == want
    assert got[0] == 1  # deviation of 0, 0, 0, 1 is exactly 0.5


def test_line_revenue_is_exact(spark):
    rows = [(3, Decimal("19.99"), Decimal("12.50")), (1, Decimal("0.01"), Decimal("100.00")), (-2, Decimal("5.00"), None)]
    df = spark.createDataFrame(rows, "quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)")
    got = [r[0] for r in df.select(line_revenue()).collect()]
    assert got == [Decimal("52.473750"), Decimal("0.000000"), None]


def test_cohort_revenue_retention_by_hand(spark):
    import datetime as dt
    from decimal import Decimal as D

    from cartwheel.plans import customers as cust

    d = dt.date
    # Made-up orders: customer 1 buys in January, skips February and returns in March;
    # customer 2 starts in January with an order whose lines all lack a price, then buys
    # in February; customer 3 places a cancelled January order before a first completed
    # one in February; an order without a buyer or date is ignored.
    orders = spark.createDataFrame(
        [
            (10, 1, d(2024, 1, 5), "Completed"),
            (11, 1, d(2024, 1, 20), "Completed"),
            (12, 1, d(2024, 3, 2), "Completed"),
            (20, 2, d(2024, 1, 31), "Completed"),
            (21, 2, d(2024, 2, 1), "Completed"),
            (30, 3, d(2024, 1, 3), "Cancelled"),
            (31, 3, d(2024, 2, 14), "Completed"),
            (40, None, d(2024, 1, 9), "Completed"),
            (41, 4, None, "Completed"),
        ],
        "order_id long, customer_id long, order_date date, order_status string",
    )
    money = "decimal(38,6)"
    sales = spark.createDataFrame(
        [
            (10, 1, d(2024, 1, 5), D("100.004")),
            (11, 1, d(2024, 1, 20), D("50.001")),
            (12, 1, d(2024, 3, 2), D("-30")),
            (20, 2, d(2024, 1, 31), None),
            (21, 2, d(2024, 2, 1), D("20")),
            (31, 3, d(2024, 2, 14), D("7.125")),
            (40, None, d(2024, 1, 9), D("999")),
        ],
        f"order_id long, customer_id long, order_date date, line_revenue {money}",
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in cust.cohort_revenue_retention(orders, sales).collect()}
    jan, feb = d(2024, 1, 1), d(2024, 2, 1)
    assert got == {
        (jan, 0): (2, 2, D("150.01"), D("100.00"), D("150.01")),
        (jan, 1): (2, 1, D("20.00"), D("13.33"), D("170.01")),
        (jan, 2): (2, 1, D("-30.00"), D("-20.00"), D("140.01")),
        (feb, 0): (1, 1, D("7.13"), D("100.00"), D("7.13")),
    }


def test_category_tree_sales_trend_by_hand(spark):
    import datetime as dt
    from decimal import Decimal as D

    from cartwheel.plans import categories as cat

    d = dt.date
    # Made-up tree: Home > Kitchen > Knives, Home > Garden; product 1 is a kitchen item,
    # product 2 a garden item, product 3 names a subcategory no node carries.
    hierarchy = spark.createDataFrame(
        [(1, "Home", None), (2, "Kitchen", 1), (3, "Garden", 1), (4, "Knives", 2)],
        "category_id long, category_name string, parent_category_id long",
    )
    products = spark.createDataFrame(
        [(1, "Home", "Kitchen"), (2, "Home", "Garden"), (3, "Home", "Attic")],
        "product_id long, category string, subcategory string",
    )
    sales = spark.createDataFrame(
        [
            (1, d(2024, 1, 3), D("10.005")),
            (1, d(2024, 3, 9), D("5")),
            (2, d(2024, 2, 1), None),
            (2, d(2024, 3, 1), D("1")),
            (3, d(2024, 1, 1), D("100")),
            (1, None, D("50")),
        ],
        "product_id long, order_date date, line_revenue decimal(38,6)",
    )
    rows = cat.category_tree_sales_trend(hierarchy, products, sales).collect()
    got = {(r.category_id, r.sales_month): (r.subtree_revenue, r.previous_month_revenue, r.running_revenue) for r in rows}
    jan, feb, mar = d(2024, 1, 1), d(2024, 2, 1), d(2024, 3, 1)
    assert got == {
        (1, jan): (D("10.01"), D("0.00"), D("10.01")),
        (1, feb): (D("0.00"), D("10.01"), D("10.01")),
        (1, mar): (D("6.00"), D("0.00"), D("16.01")),
        (2, jan): (D("10.01"), D("0.00"), D("10.01")),
        (2, mar): (D("5.00"), D("0.00"), D("15.01")),
        (3, feb): (D("0.00"), D("0.00"), D("0.00")),
        (3, mar): (D("1.00"), D("0.00"), D("1.00")),
    }


def test_join_key_totals_equals_a_plain_join(spark):
    # Key 1 holds half of the rows; keys 2 to 2001 have one row each; null and -1 have no total.
    rows = spark.range(4000).select(
        F.when(F.col("id") < 2000, 1).when(F.col("id") < 3998, F.col("id") - 1998).when(F.col("id") == 3998, -1).alias("k"),
        "id",
    )
    totals = rows.where("k > 0").groupBy("k").agg(F.sum("id").alias("s"), F.count("id").alias("n"))
    joined = join_key_totals(rows, totals, "k", "n")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(totals, "k").collect()))
