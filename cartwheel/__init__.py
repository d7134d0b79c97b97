"""cartwheel: customer and sales analytics for an online shop, built on Spark.

The package turns the shop's raw order tables into canonical tables, checks them,
lays them out for fast reads, and computes the customer, product and sales reports
(lifetime value, cohort retention, RFM segments, product performance, daily trends,
category trees, next-purchase prediction and sales cubes) as lazy DataFrames.

Layout:
    functions/   column expressions: exact money arithmetic, calendar helpers
    sources/     declared schemas, readers, canonical inputs, loaders and writers
    operators/   reusable distributed building blocks (global ordering, tiles,
                 medians, tree traversal, approximate quantiles)
    plans/       the reports and validation jobs, one function per report
    streaming/   Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
