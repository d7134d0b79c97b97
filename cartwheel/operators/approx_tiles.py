"""Tiles from approximate quantile boundaries, for inputs too large to sort exactly.

The exact tile of a row depends on its position in a total order (value, then id).
Here each tile boundary - the last position of a tile - is located approximately
with a handful of aggregations, never a sort:

1. ``percentile_approx`` of the value gives a boundary value near the boundary position.
2. Exact counts of rows below and equal to that value tell whether the boundary falls
   inside that value's tie group.
3. If it does, ``percentile_approx`` of the ids within the tie group splits it, so a
   value shared by many rows (one order, say) is still cut at the right place.

Nulls form their own group at the start or end of the order, split by id the same way.
A row's tile is 1 plus the number of boundaries it lies after. Quantiles are asked
for half a position early, (j - 0.5) / size, so floating-point rounding of j / size
never moves a boundary to the next row. Ranks from
``percentile_approx`` are within n / ``accuracy`` of the truth, so only rows that close
to a boundary can land in a neighbouring tile. Each step returns at most one value per
boundary to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _boundaries(n: int, tiles: int) -> list[int]:
    q, m = divmod(n, tiles)
    return [t * q + min(t, m) for t in range(1, tiles)]


def approx_tiles(
    df: DataFrame,
    value: str,
    id_col: str,
    tiles: int,
    out_col: str,
    descending: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add an approximate ``NTILE(tiles)`` over (``value``, ``id_col``).

    Ascending order puts nulls last; descending order puts them first. Ties in the
    value are broken by ``id_col`` ascending.
    """
    v = F.col(value)
    key = -v if descending else v
    ident = F.col(id_col)
    n, n_nn = df.agg(F.count(F.lit(1)), F.count(v)).first()
    n_null = n - n_nn
    if n == 0:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    nulls_first = descending
    plan = []  # (group, local position, group size)
    for e in _boundaries(n, tiles):
        if nulls_first:
            plan.append(("null", e, n_null) if e <= n_null else ("value", e - n_null, n_nn))
        else:
            plan.append(("value", e, n_nn) if e <= n_nn else ("null", e - n_nn, n_null))

    value_fracs = [(pos - 0.5) / size for group, pos, size in plan if group == "value" and 0 < pos < size]
    keys = []
    if value_fracs:
        keys = df.where(v.isNotNull()).agg(F.percentile_approx(key, value_fracs, accuracy)).first()[0]
    key_of = {}
    i = 0
    for j, (group, pos, size) in enumerate(plan):
        if group == "value" and 0 < pos < size:
            key_of[j] = keys[i]
            i += 1

    counts = {}
    if key_of:
        aggs = []
        for j, kv in key_of.items():
            aggs += [F.count(F.when(key < F.lit(kv), 1)).alias(f"lt{j}"), F.count(F.when(key == F.lit(kv), 1)).alias(f"eq{j}")]
        row = df.agg(*aggs).first()
        counts = {j: (row[f"lt{j}"], row[f"eq{j}"]) for j in key_of}

    # Boundary j as (key or None for the null group, id threshold, whole-group flag).
    id_aggs, bounds = [], {}
    for j, (group, pos, size) in enumerate(plan):
        if pos <= 0:
            bounds[j] = (group, None, "before")
        elif pos >= size:
            bounds[j] = (group, None, "after")
        elif group == "null":
            id_aggs.append((j, F.percentile_approx(F.when(v.isNull(), ident), (pos - 0.5) / size, accuracy)))
            bounds[j] = ("null", None, "id")
        else:
            lt, eq = counts[j]
            if pos <= lt:
                bounds[j] = ("value", key_of[j], "below_key")
            elif pos >= lt + eq:
                bounds[j] = ("value", key_of[j], "with_key")
            else:
                id_aggs.append((j, F.percentile_approx(F.when(key == F.lit(key_of[j]), ident), (pos - lt - 0.5) / eq, accuracy)))
                bounds[j] = ("value", key_of[j], "id")
    ids = {}
    if id_aggs:
        row = df.agg(*[a.alias(f"id{j}") for j, a in id_aggs]).first()
        ids = {j: row[f"id{j}"] for j, _ in id_aggs}

    after_terms: list[Column] = []
    for j, (group, kv, how) in bounds.items():
        in_null = v.isNull()
        if group == "null":
            # Boundary inside the null group.
            if how == "before":
                inside = F.lit(True)
            elif how == "after":
                inside = F.lit(False)
            else:
                inside = ident > F.lit(ids[j])
            other = F.lit(True) if nulls_first else F.lit(False)
            after = F.when(in_null, inside).otherwise(other)
        else:
            if how == "before":
                inside = F.lit(True)
            elif how == "after":
                inside = F.lit(False)
            elif how == "below_key":
                inside = key >= F.lit(kv)
            elif how == "with_key":
                inside = key > F.lit(kv)
            else:
                inside = (key > F.lit(kv)) | ((key == F.lit(kv)) & (ident > F.lit(ids[j])))
            other = F.lit(False) if nulls_first else F.lit(True)
            after = F.when(in_null, other).otherwise(inside)
        after_terms.append(after.cast("int"))
    score = F.lit(1)
    for term in after_terms:
        score = score + term
    return df.withColumn(out_col, score.cast("int"))
