"""CSV and Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             header: bool = True, **options: str) -> DataFrame:
    """CSV with a declared schema, fields mapped by position.

    With ``header=True`` the first line of each file is skipped, never used for names, so
    a header with stray spaces or other spellings cannot move a column. Without a schema
    the types are inferred, which costs an extra pass over the data and is meant only for
    exploration.
    """
    reader = spark.read.option("header", str(header).lower()).options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A Parquet dataset; partition folders become columns and their filters prune folders."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def write_partitioned(df: DataFrame, path: str, by: str | list[str], mode: str = "overwrite",
                      few_files: bool = False) -> None:
    """Parquet partitioned by ``by``; overwriting replaces the whole dataset.

    By default each task writes its own rows, which adds no shuffle and suits few partition
    values. With ``few_files`` rows are first gathered by partition; large partitions are still
    split over several tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    if few_files:
        df = df.hint("rebalance", *cols)
    df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str | list[str], values: Iterable | None = None) -> dict:
    """Overwrite only the partitions present in ``df`` and leave every other one alone. Each gets
    few files, however many tasks computed it.

    With ``values``, the partitions of a single column ``by`` that this run is about, those without
    rows are emptied too. Returns the rows written for each value, counted while writing.
    """
    cols = [by] if isinstance(by, str) else list(by)
    gathered, values, written = df.hint("rebalance", *cols), list(values or []), Observation()
    if values:
        gathered = gathered.observe(written, *(F.count_if(F.col(by) == F.lit(v)).alias(f"n{i}") for i, v in enumerate(values)))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)
    if not values:
        return {}
    rows = {v: written.get.get(f"n{i}") or 0 for i, v in enumerate(values)}
    empty_partitions(df, path, by, [v for v, n in rows.items() if not n])
    return rows


def empty_partitions(df: DataFrame, path: str, by: str, values: Iterable, kind: str = "parquet") -> None:
    """Replace the given partitions by empty ones with the columns of ``df``."""
    for value in values:
        df.limit(0).drop(by).write.mode("overwrite").option("header", "true").format(kind).save(f"{path}/{by}={value}")


def write_csv(df: DataFrame, path: str, rows_per_file: int | None = None, header: bool = True,
              mode: str = "overwrite", partition_by: str | list[str] | None = None) -> None:
    """CSV files of at most ``rows_per_file`` rows each (the writer rolls to a new file).
    With ``partition_by``, overwriting replaces only the partitions present in ``df``."""
    writer = df.write.mode(mode).option("header", str(header).lower())
    writer = writer.option("partitionOverwriteMode", "dynamic" if partition_by else "static")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.csv(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores before
    CPU-heavy row work (text parsing). A large input already has many splits and is left
    alone, so raw text is never shuffled at scale; only small inputs pay the cheap
    round-robin exchange."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
