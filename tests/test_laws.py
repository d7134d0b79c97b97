"""What the reports promise about their results, on small made-up shops."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import accounts, history, labels, shipping
from cartwheel.plans import sales as sal
from cartwheel.sources import canonical, layout
from cartwheel.sources.schemas import CUSTOMERS, ORDER_ITEMS, SCHEMAS, SHOP_ORDERS
from cartwheel.sources.shop import Shop
from tests.conftest import data_dir

ORDER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def loaded(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def version(order, date, status, at, customer=1, shipped=None):
    return order, customer, date and day(date), shipped and day(shipped), status, loaded(at)


def lines(spark, prices: dict[int, str]):
    rows = [(i, order, 1, 1, Decimal(price), Decimal(0)) for i, (order, price) in enumerate(prices.items())]
    return spark.createDataFrame(rows, ORDER_ITEMS)


def test_restated_revenue_of_an_order_that_moves_between_months(spark):
    rows = [
        version(1, "2024-01-20", "Completed", "2024-01-21 00:00:00"),
        version(1, "2024-02-03", "Completed", "2024-02-10 00:00:00"),  # the date was corrected after January had closed
        version(1, "2024-02-03", "Returned", "2024-03-05 00:00:00"),  # and the order returned after February had
        version(2, "2024-01-31", "Completed", "2024-02-01 00:00:00"),  # arrives at the very close: late
        version(3, "2024-01-31", "Completed", "2024-01-31 23:59:59"),
        version(3, "2024-01-31", "Completed", "2024-02-07 12:00:00"),  # sent again, unchanged
        version(4, "2024-01-05", "completed", "2024-01-06 00:00:00"),  # another status
    ]
    orders = spark.createDataFrame(rows + rows[:3], SHOP_ORDERS)
    df = history.revenue_restatements(history.order_state_history(orders), lines(spark, {1: "10.00", 2: "5.00"}))
    found = {r.order_month.month: r for r in df.collect()}
    january, february = found[1], found[2]
    assert (january.closed_orders, january.added_orders, january.withdrawn_orders, january.current_orders) == (2, 1, 1, 2)
    assert (january.closed_revenue, january.added_revenue, january.withdrawn_revenue, january.current_revenue) == (10, 5, 10, 5)
    assert (february.closed_orders, february.withdrawn_orders, february.current_orders, february.current_revenue) == (1, 1, 0, 0)


def test_history_repeats_any_earlier_load(spark):
    draw = random.Random(4)
    times = [loaded("2024-01-01 00:00:00") + dt.timedelta(hours=h) for h in range(40)]
    rows = [
        (o, draw.choice([1, None]), draw.choice([day("2024-01-01"), None]), None, draw.choice(["Completed", "Returned", None]), at)
        for o in range(30) for at in draw.sample(times, 6)
    ]
    states = history.order_state_history(spark.createDataFrame(rows + rows[:20], SHOP_ORDERS)).cache()
    for at in (times[0], times[17], times[39]):
        latest = {}
        for row in sorted(rows, key=lambda r: r[-1]):
            if row[-1] <= at:
                latest[row[0]] = row[:-1]
        assert Counter(map(tuple, history.orders_as_of(states, at).collect())) == Counter(latest.values())
    assert states.groupBy("order_id", "valid_from").count().where("count > 1").count() == 0


def test_shipping_days_for_even_counts_and_at_the_limit(spark):
    def sent(order, days, customer, status="Completed"):
        return order, customer, day("2024-05-01"), days if days is None else day("2024-05-01") + dt.timedelta(days), status, loaded("2024-07-01 00:00:00")

    rows = [sent(i, d, 1) for i, d in enumerate([0, 1, 2, 3, 4, 5, 6, 7, 8, 40])]  # nine of ten within 8 days
    rows += [sent(20, 2, 2), sent(21, 5, 2), sent(22, -1, 2), sent(23, None, 2, None), sent(24, 9, 2, "Cancelled")]
    rows += [sent(30, None, None), sent(31, None, 99), sent(32, None, 3)]
    customers = spark.createDataFrame([(1, "a", None, None, "Peru", None), (2, "b", None, None, "Chad", None), (3, "c", None, None, None, None)], CUSTOMERS)
    found = {r.country: tuple(r)[2:] for r in shipping.shipping_times(customers, spark.createDataFrame(rows, SHOP_ORDERS)).collect()}
    assert found == {"Peru": (10, 10, 0, 0, 4.5, 8), "Chad": (4, 2, 1, 1, 3.5, 5), None: (3, 0, 3, 0, None, None)}


def test_merged_accounts_merge_no_further(spark):
    # Made-up addresses; half of all accounts share one.
    emails = ["a@x.org", " A@X.org ", "b@x.org", None, None, "no address", "no address", "\ta@x.org", *["Shared@x.org"] * 20]
    customers = spark.createDataFrame([(i + 1, "n", e, None, None, None) for i, e in enumerate(emails)], CUSTOMERS)
    orders = spark.createDataFrame([version(i, "2024-01-01", None, "2024-01-01 00:00:00", c) for i, c in enumerate([2, 1, None, 77, 15, 15, 15])], SHOP_ORDERS)
    masters = accounts.account_masters(customers).cache()
    found = {r.customer_id: (r.master_customer_id, r.accounts) for r in masters.collect()}
    assert found == {1: (1, 2), 2: (1, 2), **{i: (i, 1) for i in range(3, 9)}, **{i: (9, 20) for i in range(9, 29)}}
    kept, moved = accounts.merged_customers(customers, masters), accounts.merged_orders(orders, masters)
    assert {r.customer_id: r.customer_id for r in kept.collect()} == {m: m for m, _ in found.values()}
    assert {r.order_id: r.customer_id for r in moved.collect()} == {0: 1, 1: 1, 2: None, 3: 77, 4: 9, 5: 9, 6: 9}
    assert moved.columns == orders.columns
    assert accounts.account_masters(kept).where("accounts > 1").count() == 0


def offers_by_hand(baskets, customers, top):
    """Brute force over (order, customer, product) rows."""
    orders, past = defaultdict(set), defaultdict(set)
    for order, customer, product in baskets:
        orders[order].add(product)
        past[customer].add(product)
    n = Counter(p for b in orders.values() for p in b)
    both = Counter((a, b) for basket in orders.values() for a in basket for b in basket if a != b)
    for customer in customers & set(past):
        scores = defaultdict(float)
        for (a, b), count in both.items():
            if a in past[customer] and b not in past[customer]:
                scores[b] += count / math.sqrt(n[a] * n[b])
        yield customer, sorted(((-round(s, 12), p) for p, s in scores.items()))[:top]


def test_lines_are_cleaned_and_joined_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(canonical, "TASK_LINES", 10)
    shop = Shop.from_frames(spark, order_items=lines(spark, {order: "1.00" for order in range(200)}), shop_orders=spark.createDataFrame(
        [version(o, "2024-01-01", "Completed", "2024-01-02 00:00:00") for o in range(200)], SHOP_ORDERS))
    assert shop.lines.rdd.getNumPartitions() == shop.lines_by_order.rdd.getNumPartitions() == 20
    assert shop.sales.count() == 200


def test_cubes_expand_cells_and_not_customers(spark):
    rows = [(c, f"c{c % 2}", p, c % 3) for c in range(12) for p in (1, 2)]
    sales = spark.createDataFrame(rows, "customer_id long, country string, product_id long, m int").selectExpr(
        "customer_id * 10 + m as order_id", "customer_id", "product_id", "make_date(2024, m + 1, 1) as order_date", "1 as quantity", "cast(1 as decimal(38,6)) as line_revenue")
    products = spark.createDataFrame([(1, "a"), (2, "b")], "product_id long, category string")
    customers = spark.createDataFrame(sorted({r[:2] for r in rows}), "customer_id long, country string")
    cells = sal._sales_cube_input(customers, products, sales)
    assert "customer_id" not in cells.columns and cells.count() == 2 * 2 * 3 + 1
    for cube in (sal.sales_cube, sal.sales_cube_approx):
        found = {(r.category, r.country, r.order_month): r.unique_customers for r in cube(customers, products, sales).collect()}
        assert found["ALL CATEGORIES", "ALL COUNTRIES", "ALL MONTHS"] == found["a", "ALL COUNTRIES", "ALL MONTHS"] == 12
        assert found["ALL CATEGORIES", "c1", "ALL MONTHS"] == 6 and found["ALL CATEGORIES", "ALL COUNTRIES", "2024-02"] == 4


def test_standard_labels_are_stable(spark):
    stored = ["Completed", " completed ", "COMPLETED", "Pending", "", None, "\tReturned"]
    orders = spark.createDataFrame([version(i, None, s, "2024-01-01 00:00:00") for i, s in enumerate(stored)], SHOP_ORDERS)
    once = labels.standardised(orders, "order_status", labels.ORDER_STATUSES)
    assert [r.order_status for r in once.orderBy("order_id").collect()] == ["Completed"] * 3 + stored[3:]
    assert once.exceptAll(labels.standardised(once, "order_status", labels.ORDER_STATUSES)).count() == 0
    assert labels.label_values(orders, "order_status", labels.ORDER_STATUSES).agg(F.sum("row_count")).first()[0] == len(stored)


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_laws_of_monthly_figures_and_the_fact_table(spark, extract):
    folder = data_dir(extract)
    sales = Shop.read(spark, folder).sales.where("order_date is not null")
    months = jobs.monthly_kpi_report(spark, folder).orderBy("order_month").collect()
    assert months[0].returning_buyers == 0 and all(m.new_buyers + m.returning_buyers == m.buyers for m in months)
    assert sum(m.new_buyers for m in months) == sales.agg(F.count_distinct("customer_id")).first()[0]
    facts = jobs.sales_fact_table(spark, folder)
    assert facts.count() == jobs.load_order_items(spark, folder).count()
    total = {r.source: r.total_revenue for r in jobs.revenue_reconciliation(spark, folder).collect()}["order_line_sales"]
    assert facts.where("order_status = 'Completed'").agg(F.sum("line_revenue")).first()[0] == total


def test_purchase_model_beats_the_mean_and_ignores_the_tested_quarter(spark, tmp_path):
    source, changed = data_dir("sf0.01"), str(tmp_path / "changed")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "shop_orders":  # later orders go to other customers, and half of them disappear
            late = F.col("order_date") >= "2024-10-01"
            df = df.where(~F.coalesce(late, F.lit(False)) | (F.col("order_id") % 2 == 0)).withColumn("customer_id", F.when(late, F.col("customer_id") + 1).otherwise(F.col("customer_id")))
        df.write.parquet(f"{changed}/{name}.parquet")
    found = jobs.customer_purchase_model(spark, source).collect()
    share = sum(r.ordered_in_quarter for r in found) / len(found)
    assert len(found) >= 1000
    assert sum((r.purchase_probability - r.ordered_in_quarter) ** 2 for r in found) / len(found) <= 0.85 * share * (1 - share)
    other = {r.customer_id: r for r in jobs.customer_purchase_model(spark, changed).collect()}
    assert {r.customer_id for r in found} == set(other)
    assert all(abs(other[r.customer_id].purchase_probability - r.purchase_probability) < 1e-5 for r in found)
    assert any(other[r.customer_id].ordered_in_quarter != r.ordered_in_quarter for r in found)


def test_buckets_follow_the_first_size_and_stay(spark, tmp_path):
    assert layout.bucket_count(spark, "no_such_table", 1) == 8
    assert layout.bucket_count(spark, "no_such_table", 1_000_000_000) == 256
    df = spark.range(100).withColumnRenamed("id", "k")
    for rows in (50_000_000, 100):
        assert layout.write_bucketed(df, "kept_buckets", str(tmp_path / "t"), "k", rows).count() == 100
        assert layout.bucket_count(spark, "kept_buckets", 1) == 16
