"""Named tables: catalog tables, temporary views and JDBC databases."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, path: str | None = None) -> int:
    """Drop and recreate the table ``name`` from ``df`` and return its row count.

    Rows are counted while they are written. ``path`` makes it an external table at that location.
    """
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return written.get.get("rows") or 0


@contextmanager
def register(tables: dict[str, DataFrame]) -> Iterator[SparkSession]:
    """Name frames as temporary views for a block of user SQL, then drop the names."""
    spark = None
    try:
        for name, df in tables.items():
            spark = df.sparkSession
            df.createOrReplaceTempView(name)
        yield spark
    finally:
        for name, df in tables.items():
            df.sparkSession.catalog.dropTempView(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000, mode: str = "append", num_partitions: int | None = None) -> None:
    """Append rows to a database table in batches of ``batch_size`` rows per round trip.

    ``num_partitions`` bounds the number of concurrent connections the write opens.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table or ``(select ...) alias`` as a frame, read in parallel ranges of
    ``partition_column`` when one is given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions or 8, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)
