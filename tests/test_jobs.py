"""Jobs without a SQL statement: approximations, layouts, restarts and edge cases."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import customers as cust
from cartwheel.plans import nightly
from cartwheel.plans import sales as sal
from cartwheel.session import checkpoint_dir
from cartwheel.sources import incremental as inc
from cartwheel.sources import loaders
from cartwheel.sources import signups as sig
from cartwheel.sources.canonical import current_orders
from cartwheel.sources.readers import SchemaMismatch, read_declared, read_source
from cartwheel.sources.schemas import CUSTOMERS, PRIMARY_KEYS
from cartwheel.sources.shop import Shop
from tests.conftest import data_dir

SMALL = "sf0.01"


def _within(estimate, exact, rel=0.05, exact_below=20):
    if exact <= exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_sales_cube_approx_counts_are_within_bounds(spark):
    folder = data_dir(SMALL)
    keys = ["category", "country", "order_month", "category_grouping", "country_grouping", "month_grouping"]
    exact = {tuple(r[k] for k in keys): r for r in jobs.sales_cube(spark, folder).collect()}
    approx = {tuple(r[k] for k in keys): r for r in jobs.sales_cube_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert _within(a.total_orders, e.total_orders) and _within(a.unique_customers, e.unique_customers)
        assert (a.total_units_sold, a.total_revenue, a.avg_order_value) == (e.total_units_sold, e.total_revenue, e.avg_order_value)


def test_daily_unique_customers_approx(spark):
    folder = data_dir("odd")
    exact = {r.order_date: r for r in jobs.daily_sales(spark, folder).collect()}
    approx = {r.order_date: r for r in jobs.daily_unique_customers_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for d, e in exact.items():
        assert _within(approx[d].approx_unique_customers, e.unique_customers)
        assert _within(approx[d].approx_orders, e.orders_count)


def test_category_median_approx_is_near_the_middle(spark):
    folder = data_dir(SMALL)
    sales = jobs.product_sales(spark, folder).where(F.col("total_revenue").isNotNull()).collect()
    by_cat = {}
    for r in sales:
        by_cat.setdefault(r.category, []).append(r.total_revenue)
    for r in jobs.category_median_revenue_approx(spark, folder).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.products_counted == n
        middle = (n + 1) / 2
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median_revenue]
        assert positions and min(abs(p - middle) for p in positions) <= max(1, 0.01 * n)


def test_rfm_scores_approx_follow_the_rules(spark):
    folder = data_dir("odd")
    exact = {r.customer_id: r for r in jobs.rfm_scores(spark, folder).collect()}
    approx = {r.customer_id: r for r in jobs.rfm_scores_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for cid, e in exact.items():
        for col in ("recency_score", "frequency_score", "monetary_score"):
            assert abs(getattr(approx[cid], col) - getattr(e, col)) <= 1


def test_empty_sales_give_one_grand_total_row(spark):
    shop = Shop.read(spark, data_dir("sf0.001"))
    empty = shop.sales.limit(0)
    rows = sal.sales_cube(shop.customers, shop.products, empty).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.category, r.country, r.order_month) == ("ALL CATEGORIES", "ALL COUNTRIES", "ALL MONTHS")
    assert (r.total_orders, r.unique_customers, r.total_revenue) == (0, 0, None)
    assert (r.category_grouping, r.country_grouping, r.month_grouping) == (1, 1, 1)


def test_loads_keep_every_keyed_row_unchanged(spark):
    folder = data_dir("odd")
    raw = read_source(spark, folder, "customers")
    loaded = Counter(map(tuple, jobs.load_customers(spark, folder).collect()))
    assert Counter(map(tuple, raw.where("customer_id is not null").collect())) == loaded
    again = jobs.load_customers(spark, folder)
    assert Counter(map(tuple, again.collect())) == loaded


def test_declared_schema_rejects_a_retyped_column(spark):
    scratch = tempfile.mkdtemp(prefix="cartwheel-schema-")
    path = os.path.join(scratch, "customers.parquet")
    spark.createDataFrame([("1", "x")], "customer_id string, customer_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, CUSTOMERS)


def test_declared_schema_rejects_an_absent_column(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cartwheel-schema-"), "customers.parquet")
    spark.createDataFrame([(1,)], "customer_id long").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, CUSTOMERS)


def test_quarantine_and_valid_lines_split_distinct_rows(spark):
    folder = data_dir("odd")
    q = jobs.quarantine_order_lines(spark, folder)
    distinct = read_source(spark, folder, "order_items").distinct().count()
    classified = spark.read.parquet(jobs._out(spark, folder, "order_lines_classified"))
    valid = spark.read.parquet(jobs._out(spark, folder, "order_lines_valid"))
    assert classified.count() == distinct == q.count() + valid.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "conflicting_key", "orphan_order", "orphan_product"}


@pytest.mark.parametrize("stop", ["2023-01-01 00:00:00", "2023-03-16 00:00:00", "2023-03-15 11:30:00"])
def test_incremental_load_stopped_anywhere_equals_full_load(spark, stop):
    folder = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="cartwheel-incremental-")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "orders")
    arriving = read_source(spark, folder, "shop_orders").where(F.col("order_id").isNotNull())
    arriving = arriving.where(F.col("loaded_at") < F.lit("2023-06-01").cast("timestamp_ntz"))
    # What has arrived by then is merged; the rest comes later, some of it on the same day.
    inc.merge_batches(spark, arriving.where(F.col("loaded_at") < F.lit(stop).cast("timestamp_ntz")), state)
    inc.merge_batches(spark, arriving, state)
    full = Counter(map(tuple, current_orders(arriving).select(*inc.ORDER_COLUMNS).collect()))
    assert Counter(map(tuple, inc.compact(spark, state, out).collect())) == full


def test_incremental_load_stopped_before_its_mark_is_repeated(spark, monkeypatch):
    folder = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="cartwheel-incremental-")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "orders")
    arriving = read_source(spark, folder, "shop_orders").where("order_id is not null and loaded_at < timestamp_ntz'2021-04-01'")
    create, calls = type(spark).createDataFrame, []

    def stops_at_second_mark(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return create(self, *args, **kwargs)

    monkeypatch.setattr(type(spark), "createDataFrame", stops_at_second_mark)
    with pytest.raises(KeyboardInterrupt):
        inc.merge_batches(spark, arriving, state)
    monkeypatch.undo()
    inc.merge_batches(spark, arriving, state)
    full = Counter(map(tuple, current_orders(arriving).select(*inc.ORDER_COLUMNS).collect()))
    assert Counter(map(tuple, inc.compact(spark, state, out).collect())) == full


def test_small_load_replaces_only_the_parts_of_its_orders(spark):
    scratch = tempfile.mkdtemp(prefix="cartwheel-incremental-")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "orders")

    def files():
        return {os.path.join(at, f) for at, _, names in os.walk(out) for f in names if f.startswith("part-") and "_seen" not in at}

    rows = "select id as order_id, 1L customer_id, date'2024-01-01' order_date, date'2024-01-02' ship_date"
    first = spark.sql(f"{rows}, 'Pending' order_status, timestamp_ntz'2024-01-03 00:00:00' loaded_at from range(500)")
    inc.merge_batches(spark, first, state)
    assert inc.compact(spark, state, out).count() == 500
    later = spark.sql(f"{rows}, 'Completed' order_status, timestamp_ntz'2024-01-04 00:00:00' loaded_at from range(7, 8)")
    inc.merge_batches(spark, first.union(later), state)
    inc.compact(spark, state, out)
    latest = spark.sql(f"{rows}, 'Returned' order_status, timestamp_ntz'2024-01-05 00:00:00' loaded_at from range(7, 8)")
    before = files()
    inc.merge_batches(spark, first.union(later).union(latest), state)
    found = {r.order_id: r.order_status for r in inc.compact(spark, state, out).collect()}
    assert len(found) == 500 and {k for k, v in found.items() if v != "Pending"} == {7} and found[7] == "Returned"
    assert 1 <= len(before - files()) <= len(before) // 8


def test_a_second_extract_keeps_signups_and_repeats_no_key(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="cartwheel-customers-"), "customers")
    customers = read_source(spark, data_dir("odd"), "customers").where("customer_id is not null")
    sig.write_customer_table(customers, table)
    added = sig.append_customer_signups(spark, table, read_source(spark, data_dir("odd"), "customer_signups"))
    added = {r.signup_id: r.customer_id for r in added.collect()}
    sig.write_customer_table(customers.limit(50), table)
    rows = sig.read_customer_table(spark, table)
    assert {r.signup_id: r.customer_id for r in rows.where("origin = 'signup'").collect()} == added
    assert rows.count() == rows.select("customer_id").distinct().count() == 50 + len(added)
    clash = customers.limit(1).withColumn("customer_id", F.lit(min(added.values())).cast("long"))
    with pytest.raises(sig.KeyConflict):
        sig.write_customer_table(clash, table)
    assert sig.read_customer_table(spark, table).count() == 50 + len(added)


def test_signups_get_keys_after_the_highest_and_apply_once(spark):
    folder = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="cartwheel-signups-")
    table = os.path.join(scratch, "customers")
    customers = read_source(spark, folder, "customers").where("customer_id is not null")
    signups = read_source(spark, folder, "customer_signups")
    sig.write_customer_table(customers, table)
    top = customers.agg(F.max("customer_id")).first()[0]
    first = sig.append_customer_signups(spark, table, signups).collect()
    distinct = signups.dropDuplicates(["signup_id"]).orderBy("submitted_at", "signup_id").collect()
    assert [r.customer_id for r in sorted(first, key=lambda r: r.customer_id)] == list(
        range(top + 1, top + 1 + len(distinct))
    )
    by_id = {r.signup_id: r.customer_id for r in first}
    assert [by_id[r.signup_id] for r in distinct] == list(range(top + 1, top + 1 + len(distinct)))
    second = sig.append_customer_signups(spark, table, signups).collect()
    assert sorted(map(tuple, second)) == sorted(map(tuple, first))
    assert sig.read_customer_table(spark, table).count() == customers.count() + len(distinct)


def test_rows_of_conflicting_lines_are_found_without_shuffling_all_lines(spark):
    raw = read_source(spark, data_dir(SMALL), "order_items")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = loaders.conflicting_lines(raw)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
        keys = Counter(r.order_item_id for r in raw.distinct().collect())
        assert found.count() == sum(1 for r in raw.collect() if r.order_item_id is None or keys[r.order_item_id] > 1) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_by_month_partitions_prune(spark):
    folder = data_dir(SMALL)
    back = jobs.write_orders_by_month(spark, folder)
    month = back.where(F.col("order_month") == "2023-03")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-03" in plan
    assert month.where(F.date_format("order_date", "yyyy-MM") != "2023-03").count() == 0
    assert back.count() == jobs.load_shop_orders(spark, folder).count()


def test_bucketed_tables_join_without_shuffle(spark):
    folder = data_dir(SMALL)
    lines = jobs.write_sales_bucketed(spark, folder)
    assert lines.count() == jobs.load_order_items(spark, folder).count()
    plan = lines.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    files = [os.path.basename(f) for f in lines.inputFiles()]
    assert len({f.split("_")[1] for f in files}) == len(files)  # one file per bucket


def test_clustered_files_hold_sorted_customer_ranges(spark):
    folder = data_dir(SMALL)
    back = jobs.write_orders_clustered(spark, folder)
    per_file = back.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")
    ).where(F.col("lo").isNotNull()).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
    assert back.count() == jobs.load_shop_orders(spark, folder).count()


def test_nightly_run_resumes_and_then_reads_new_data(spark, monkeypatch):
    folder, scratch = tempfile.mkdtemp(prefix="cartwheel-extract-"), tempfile.mkdtemp(prefix="cartwheel-nightly-")
    for name in PRIMARY_KEYS:
        read_source(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")

    def run():
        return {r.job_name: r.rows for r in nightly.nightly_analytics_run(spark, folder, scratch, jobs.DATA_AS_OF).collect()}

    def stops(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(nightly.val, "primary_key_violations", stops)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.undo()
    monkeypatch.setattr(nightly.loaders, "load_customers", stops)  # done before the stop, so not run again
    first = run()
    monkeypatch.undo()
    assert len(first) == 16 and first["load_customers"] == read_source(spark, folder, "customers").count()
    read_source(spark, data_dir("sf0.001"), "customers").limit(50).write.mode("overwrite").parquet(f"{folder}/customers.parquet")
    assert run()["load_customers"] == 50


def test_customer_360_equals_its_three_reports(spark):
    folder = data_dir("odd")
    clv = {r.customer_id: r for r in jobs.customer_lifetime_value(spark, folder).collect()}
    seg = {r.customer_id: r for r in jobs.rfm_segmentation(spark, folder).collect()}
    pred = {r.customer_id: r for r in jobs.next_purchase_prediction(spark, folder).collect()}
    got = {r.customer_id: tuple(r) for r in jobs.customer_360(spark, folder).collect()}
    want = {}
    for cid, c in clv.items():
        p = pred.get(cid)
        want[cid] = (
            cid, c.lifetime_value, c.clv_rank, seg[cid].rfm_calculated_segment, seg[cid].rfm_total_score,
            p.customer_status if p else None, p.predicted_next_order_date if p else None,
        )
    assert got == want


def test_reports_leave_no_checkpoints_and_keep_their_row_order(spark):
    folder = data_dir("sf0.001")
    base = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(base))
    rows = jobs.customer_lifetime_value(spark, folder).collect()
    jobs.category_tree(spark, folder).collect()
    assert {d for d in os.listdir(base) if not d.startswith(".")} <= before
    assert rows == sorted(rows, key=lambda r: (r.clv_rank, r.customer_id))


def test_reports_on_another_order_status(spark):
    """A report on returned orders equals the usual one after the two statuses change places."""
    folder = data_dir("sf0.001")
    returned = Shop.read(spark, folder, status="Returned")
    status = F.col("order_status")
    swapped = F.when(status == "Returned", "Completed").when(status == "Completed", "Returned").otherwise(status)
    usual = Shop.read(spark, folder)
    usual = Shop.from_frames(spark, orders=usual.orders.withColumn("order_status", swapped), lines=usual.lines)
    lines = returned.sales.select("order_item_id", "line_revenue").collect()
    assert lines and Counter(lines) == Counter(usual.sales.select("order_item_id", "line_revenue").collect())
    for report in (
        lambda orders, **named: cust.cohort_retention(orders, **named),
        lambda orders, **named: cust.next_purchase_prediction(returned.customers, orders, jobs.DATA_AS_OF, **named),
    ):
        rows = report(returned.orders, status="Returned").collect()
        assert rows and Counter(rows) == Counter(report(usual.orders).collect())


def test_daily_trends_with_other_lengths(spark):
    days = [(1, 7, "2024-01-01", "10.00"), (2, 7, "2024-01-02", "20.00"), (3, 8, "2024-01-05", "50.00")]
    sales = spark.createDataFrame(days, "order_id long, customer_id long, day string, revenue string").select(
        "order_id", "customer_id", F.col("day").cast("date").alias("order_date"),
        F.col("revenue").cast("decimal(38,6)").alias("line_revenue"),
    )
    rows = sorted(sal.daily_sales_trends(sales, short=1, long=2, lag=1).collect())
    found = [(r.moving_avg_7day, r.moving_avg_30day, r.week_over_week_growth_pct) for r in rows]
    assert found == [(10, 10, None), (20, 15, 100), (50, 35, 150)]
