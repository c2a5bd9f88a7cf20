"""Shared pieces of the jobs: table access, the registry, and the customer record shape."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.registry import Registry, load_registry
from tidemark.sources.tables import read_table, table_path

CUSTOMERS_TOPIC = "dbserver1.inventory.customers"
ORDERS_TOPIC = "dbserver1.inventory.orders"
VALUE_SUFFIX = "-value"
KEY_SUFFIX = "-key"

# Decoded customer record, as columns: the changelog fields plus the phone added
# in the second value schema.
CUSTOMER_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("__source_ts_ms", T.LongType(), True),
        T.StructField("__op", T.StringType(), True),
        T.StructField("__lsn", T.LongType(), True),
    ]
)
CHANGELOG_FIELDS = ["id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn"]


def record_without(*names: str) -> T.StructType:
    """The customer record shape without the named fields."""
    return T.StructType([f for f in CUSTOMER_RECORD.fields if f.name not in names])


@dataclass
class Tables:
    """The landed tables of one folder, read lazily, plus the collected registry."""

    spark: SparkSession
    folder: str
    _registry: Registry | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def registry(self) -> Registry:
        if self._registry is None:
            self._registry = load_registry(self.table("schema_registry"))
        return self._registry

    def registry_df(self) -> DataFrame:
        return self.registry().to_dataframe(self.spark)


def midpoint(df: DataFrame, col: str, num: int = 1, den: int = 2) -> int | None:
    """A position num/den of the way between a column's smallest and greatest value."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"] + (row["hi"] - row["lo"]) * num // den)
