"""The shop's tables read from one folder, plus the canonical inputs derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import canonical
from cartwheel.sources.readers import read_source
from cartwheel.sources.schemas import COMPLETED


@dataclass
class Shop:
    """Raw and canonical shop tables.

    Build it with :meth:`read` from a folder of Parquet files, or with
    :meth:`from_frames` from canonical DataFrames (as the nightly run does after its
    loads, so reports reuse the written tables instead of deduplicating again).
    ``status`` is the order status that counts as a sale: ``Shop.read(spark, folder,
    status="Returned").sales`` lets every sales report tell what was returned.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict = field(default_factory=dict)
    status: str = COMPLETED

    @classmethod
    def read(cls, spark: SparkSession, folder: str, status: str = COMPLETED) -> "Shop":
        return cls(spark, folder, status=status)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        return cls(spark, None, dict(frames))

    def raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.folder is None:
            raise KeyError(f"table {name} was not given")
        return read_source(self.spark, self.folder, name)

    @cached_property
    def customers(self) -> DataFrame:
        """Customers with a key (a null key cannot be joined to)."""
        return self.raw("customers").where(F.col("customer_id").isNotNull())

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products").where(F.col("product_id").isNotNull())

    @cached_property
    def hierarchy(self) -> DataFrame:
        return self.raw("category_hierarchy").where(F.col("category_id").isNotNull())

    @cached_property
    def orders(self) -> DataFrame:
        """Current orders: the latest version of each order."""
        if "orders" in self.frames:
            return self.frames["orders"]
        return canonical.current_orders(self.raw("shop_orders"))

    @cached_property
    def lines(self) -> DataFrame:
        """Clean order lines."""
        if "lines" in self.frames:
            return self.frames["lines"]
        return canonical.clean_lines(self.raw("order_items"))

    @cached_property
    def _line_count(self) -> int:
        return (self.frames["lines"] if "lines" in self.frames else self.raw("order_items")).count()

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """Clean order lines, dealt out by order to be joined with :attr:`orders_for_lines` in tasks of bounded size."""
        return canonical.spread_lines(self.lines, "order_id", self._line_count)

    @cached_property
    def orders_for_lines(self) -> DataFrame:
        """Current orders, dealt out like :attr:`lines_by_order`."""
        return canonical.spread_lines(self.orders, "order_id", self._line_count)

    @cached_property
    def sales(self) -> DataFrame:
        """Clean lines of the current orders that count as sales, with net revenue."""
        if "sales" in self.frames:
            return self.frames["sales"]
        return canonical.sales_lines(self.lines_by_order, self.orders_for_lines, self.status)

    def with_materialised_sales(self, path: str) -> "Shop":
        """A copy whose sales lines are written to ``path`` once and read from there.

        Worth it when several reports read the sales lines: the deduplication and the
        lines-to-orders join then run once instead of once per report.
        """
        from cartwheel.sources.tables import write_table

        frames = dict(self.frames)
        frames.update(customers=self.customers, products=self.products, category_hierarchy=self.hierarchy,
                      orders=self.orders, lines=self.lines)
        frames["sales"] = write_table(self.sales, path)
        return Shop(self.spark, self.folder, frames, self.status)
