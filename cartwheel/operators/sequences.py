"""Per-key sequences (row number, running sum, previous and next row) that split hot keys.

A window partitioned by customer puts all of one customer's rows in one task, and a
shared guest account can hold a large share of all orders. Instead the rows are
range-partitioned on (key, order...), so a hot key spreads over several partitions:

1. Range-partition and checkpoint, then tag every row with its partition index.
2. Window over (partition, key): local row number, running sum, previous and next
   row. Each such group is at most one range partition.
3. Summarise each (partition, key) group - count, sums, first and last row - and run a
   window over the summaries per key, ordered by partition. A key has at most one
   summary per partition, so this window is small even for the hottest key.
4. Join the carried totals back on (partition, key), which splits a hot key into as
   many join keys as partitions it spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpointed


def keyed_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str | None = None,
    neighbour: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add per-``key`` sequence columns, ordered by the columns ``order`` ascending, nulls last.

    ``order`` must be a total order within a key (end it with a unique column).
    Added columns:
      ``seq_number``   1, 2, ... within the key
      ``seq_count``    rows of the key
      ``running_sum``  sum of non-null ``value`` over this and earlier rows (null while all null)
      ``prev_<neighbour>`` and ``next_<neighbour>``: ``neighbour`` of the adjacent rows
    Rows with a null key form one group, like any other key.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in (key, *order)]
    ranged = checkpointed(df.repartitionByRange(n_parts, *sort))
    ranged = ranged.withColumn("_part", F.spark_partition_id())

    within = [F.col(c).asc_nulls_last() for c in order]
    local = Window.partitionBy("_part", key).orderBy(*within)
    local_all = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {
        "_rn": F.row_number().over(local),
        "_is_last": F.row_number().over(local) == F.count(F.lit(1)).over(local_all),
    }
    if value:
        cols["_run"] = F.sum(value).over(local_run)
        cols["_run_nn"] = F.count(value).over(local_run)
    if neighbour:
        cols["_prev"] = F.lag(neighbour).over(local)
        cols["_next"] = F.lead(neighbour).over(local)
    rows = ranged.withColumns(cols)

    # One summary per (partition, key): its size, sums and its first and last neighbour.
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        aggs += [F.sum(value).alias("_sum"), F.count(value).alias("_nn")]
    if neighbour:
        # Struct order (is-null flag, value) per sort column reproduces "ascending, nulls last".
        keyed = [x for c in order for x in (F.col(c).isNull(), F.col(c))]
        aggs += [
            F.min(F.struct(*keyed, F.col(neighbour).alias("_v"))).alias("_first"),
            F.max(F.struct(*keyed, F.col(neighbour).alias("_v"))).alias("_last"),
        ]
    groups = ranged.groupBy("_part", key).agg(*aggs)

    per_key = Window.partitionBy(key).orderBy("_part")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    whole = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = {
        "_carry_n": F.coalesce(F.sum("_n").over(before), F.lit(0)),
        "seq_count": F.sum("_n").over(whole),
    }
    if value:
        carry_cols["_carry_sum"] = F.sum("_sum").over(before)
        carry_cols["_carry_nn"] = F.coalesce(F.sum("_nn").over(before), F.lit(0))
    if neighbour:
        carry_cols["_carry_prev"] = F.lag(F.col("_last._v")).over(per_key)
        carry_cols["_carry_next"] = F.lead(F.col("_first._v")).over(per_key)
    carries = groups.withColumns(carry_cols).drop("_n", "_sum", "_nn", "_first", "_last")
    carries = carries.withColumnRenamed("_part", "_cpart").withColumnRenamed(key, "_ckey")

    joined = rows.join(
        carries,
        (rows["_part"] == carries["_cpart"]) & rows[key].eqNullSafe(carries["_ckey"]),
        "inner",
    )
    out = {"seq_number": (F.col("_carry_n") + F.col("_rn")).cast("int")}
    if value:
        total = F.coalesce(F.col("_carry_sum"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0))
        out["running_sum"] = F.when(F.col("_carry_nn") + F.col("_run_nn") > 0, total)
    if neighbour:
        out[f"prev_{neighbour}"] = F.when(F.col("_rn") == 1, F.col("_carry_prev")).otherwise(F.col("_prev"))
        out[f"next_{neighbour}"] = F.when(F.col("_is_last"), F.col("_carry_next")).otherwise(F.col("_next"))
    result = joined.withColumns(out)
    drop = ["_part", "_cpart", "_ckey", "_rn", "_is_last", "_run", "_run_nn", "_prev", "_next",
            "_carry_n", "_carry_sum", "_carry_nn", "_carry_prev", "_carry_next"]
    return result.drop(*[c for c in drop if c in result.columns])
