"""Structured Streaming versions of the incremental reports.

Order rows arrive as a stream; later versions of an order (a Completed order turning
Returned, a late correction) must change results that were already published, and
nothing is dropped for lateness. The pipeline therefore works with retractions:

1. :func:`order_changes` keeps each order's current version in keyed state and emits
   a signed change whenever a newer version arrives: -1 for the version it replaces
   and +1 for the new one.
2. A stream-static join attaches each order's line totals, computed once from the
   clean lines (a static table).
3. A streaming aggregate sums the signed contributions at the grain the report needs
   (customer, day x customer, ...); Spark keeps it in the checkpointed state store.
4. After every micro-batch, ``foreachBatch`` derives the report from the aggregate and
   replaces the output table, so a replayed batch writes the same table again.
"""
