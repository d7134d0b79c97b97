"""Reports on buyers, demand and outcomes, on small made-up shops worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import demand as dem
from cartwheel.plans import movements, taste
from cartwheel.sources.schemas import SCHEMAS, SHOP_ORDERS
from tests.conftest import data_dir

AS_OF = dt.date(2025, 1, 1)
SALES = "customer_id long, order_date date, line_revenue decimal(38,6)"


def test_revenue_bridge_names_each_change(spark):
    def bought(customer, month, revenue):
        return customer, month and dt.date(2024, month, 15), revenue if revenue is None else Decimal(revenue)

    rows = [
        bought(1, 1, 10), bought(1, 2, 4), bought(1, 2, 3), bought(1, 6, 5),  # spends less, pauses, comes back
        bought(2, 1, 1), bought(2, 2, 9), bought(3, 2, None),  # spends more; buys without a known price
        bought(None, 3, 99), bought(4, None, 99),
    ]
    found = [tuple(map(int, r[1:])) for r in movements.customer_revenue_bridge(spark.createDataFrame(rows, SALES)).orderBy("order_month").collect()]
    # previous, new, regained, increased, decreased, lost, revenue
    assert found == [
        (0, 11, 0, 0, 0, 0, 11), (11, 0, 0, 8, 3, 0, 16), (16, 0, 0, 0, 0, 16, 0),
        (0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0), (0, 0, 5, 0, 0, 0, 5),
    ]
    assert movements.customer_revenue_bridge(spark.createDataFrame([], SALES)).count() == 0


def test_repeat_curve_counts_orders_still_waiting(spark):
    draw = random.Random(3)
    # Customer 0 has most orders, several on one day.
    orders = [(draw.choice([0, 0, 0, *range(1, 30)]), AS_OF - dt.timedelta(draw.randrange(-3, 60))) for _ in range(200)]
    rows = [(i, c, d, None, "Completed", dt.datetime(2025, 2, 1)) for i, (c, d) in enumerate(orders)]
    rows += [(900, None, AS_OF, None, "Completed", dt.datetime(2025, 2, 1)), (901, 1, dt.date(2024, 12, 1), None, "Returned", dt.datetime(2025, 2, 1))]
    dates, waits = defaultdict(list), defaultdict(list)
    for customer, date in orders:
        if date < AS_OF:
            dates[customer].append(date)
    for own in dates.values():
        own.sort()
        for i, date in enumerate(own):
            following = own[i + 1] if i + 1 < len(own) else None
            waits[min(i + 1, 4)].append((((following or AS_OF) - date).days, following is not None))
    expected = {}
    for number, own in waits.items():
        left = 1.0
        for days in sorted({d for d, again in own if again}):
            waiting, again = sum(d >= days for d, _ in own), own.count((days, True))
            left *= 1 - again / waiting
            expected[number, days] = waiting, again, pytest.approx(1 - left)
    found = movements.repeat_purchase_curve(spark.createDataFrame(rows, SHOP_ORDERS), AS_OF).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected


def groupings(items: list, most: int):
    """Every way to split ``items`` into at most ``most`` groups."""
    if not items:
        yield []
        return
    for rest in groupings(items[1:], most):
        for i in range(len(rest)):
            yield [*rest[:i], [items[0], *rest[i]], *rest[i + 1:]]
        if len(rest) < most:
            yield [[items[0]], *rest]


def cost(groups) -> float:
    total = 0.0
    for group in groups:
        mean = [sum(x) / len(group) for x in zip(*group)]
        total += sum((a - b) ** 2 for profile in group for a, b in zip(profile, mean))
    return total


@pytest.mark.parametrize("seed", range(3))
def test_taste_segments_are_close_to_the_best_grouping(spark, seed):
    draw = random.Random(seed)
    distinct = []
    for _ in range(9):
        weights = [draw.random() ** 3 for _ in range(4)]
        distinct.append([w / sum(weights) for w in weights])
    rows = [(i, distinct[i % 9]) for i in range(18)]
    found = taste.taste_segments(spark.createDataFrame(rows, "customer_id long, profile array<double>").repartition(3)).collect()
    groups = defaultdict(list)
    for r in found:
        groups[r.segment].append(r.profile)
    assert sorted(groups) == [1, 2, 3, 4, 5, 6] and len(found) == 18
    assert [len(groups[s]) for s in sorted(groups)] == sorted(map(len, groups.values()), reverse=True)
    assert all(len({r.segment for r in found if r.customer_id % 9 == i}) == 1 for i in range(9))
    assert cost(groups.values()) <= 1.15 * 2 * min(map(cost, groupings(distinct, 6)))


def test_taste_profiles_join_spellings_of_a_category(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(1, "Toys"), (2, " toys "), (3, "Books"), (4, None)], "product_id long, category string")
    sales = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 3), (1, 4), (2, 4), (None, 1), (9, 1)], "customer_id long, product_id long")
    names = taste.category_names(products)
    assert names == ["books", "toys"]
    assert [tuple(r) for r in taste.taste_profiles(customers, products, sales, names).collect()] == [(1, [0.5, 0.5])]
    nobody = taste.taste_profiles(customers.limit(0), products, sales, names)
    assert taste.taste_segments(nobody).count() == 0


def test_forecast_beats_last_year_and_ignores_the_tested_months(spark, tmp_path):
    source, changed = data_dir("sf0.01"), str(tmp_path / "changed")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "shop_orders":  # half of the later orders disappear
            df = df.where(~F.coalesce(F.col("order_date") >= "2024-10-01", F.lit(False)) | (F.col("order_id") % 2 == 0))
        df.write.parquet(f"{changed}/{name}.parquet")
    found = {(r.product_id, r.order_month): r for r in jobs.product_demand_forecast(spark, source).collect()}
    other = {(r.product_id, r.order_month): r for r in jobs.product_demand_forecast(spark, changed).collect()}
    demand = {(r.product_id, r.order_month): r.units for r in spark.read.parquet(jobs.table_path(spark, source, "monthly_demand")).collect()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in found.values())
    repeated = sum(abs(demand.get((p, m.replace(year=2023)), 0) - r.actual_units) for (p, m), r in found.items())
    assert len(found) >= 300 and error <= 0.8 * repeated
    assert {k: r.forecast_units for k, r in found.items()} == {k: pytest.approx(r.forecast_units) for k, r in other.items()}
    assert sum(r.actual_units for r in other.values()) < sum(r.actual_units for r in found.values())
    coming = spark.read.parquet(jobs.table_path(spark, source, "demand_forecast"))
    assert {r.order_month.month for r in coming.select("order_month").distinct().collect()} == {1, 2, 3}


def test_forecast_of_a_young_shop(spark):
    rows = [(1, dt.date(2024, 8, 1), 4), (1, dt.date(2024, 9, 1), 8), (2, dt.date(2024, 9, 1), -3), (3, dt.date(2024, 10, 1), 5)]
    demand = spark.createDataFrame(rows, "product_id long, order_month date, units long")
    found = {(r.product_id, r.order_month.month): r.forecast_units for r in dem.demand_forecast(demand, dt.date(2024, 10, 1), 2).collect()}
    assert set(found) == {(1, 10), (1, 11), (2, 10), (2, 11)}
    assert found[1, 10] > 4 and found[2, 10] == 0
    assert dem.demand_forecast(demand, dt.date(2020, 1, 1)).count() == 0


def test_outcomes_agree_with_the_sales_cube(spark):
    folder = data_dir("odd")
    outcomes = jobs.order_outcome_cube(spark, folder)
    measures = ["category", "total_orders", "unique_customers", "total_units_sold", "total_revenue", "avg_order_value"]
    sold = outcomes.where("order_status = 'Completed' and status_grouping = 0 and segment_grouping = 1 and category_grouping = 0")
    cube = jobs.sales_cube(spark, folder).where("category_grouping = 0 and country_grouping = 1 and month_grouping = 1")
    assert sold.select(measures).exceptAll(cube.select(measures)).count() == 0 and sold.count() == cube.count()


def test_waterfall_adds_up(spark):
    rows = jobs.profit_waterfall(spark, data_dir("odd")).collect()
    assert any(r.incomplete_lines for r in rows)
    assert all(r.revenue == r.list_value - r.price_cuts - r.discounts and r.profit == r.revenue - r.cost for r in rows)
