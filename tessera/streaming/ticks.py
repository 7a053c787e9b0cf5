"""Continuous tick ingest: feed files arriving in a landing folder to the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.market import EVENT_COLUMNS, EVENT_SCHEMA, parse_feed_lines
from tessera.session import work_path


def feed_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Lines of every file that appears anywhere below ``landing``, as (source_file, line).

    Each micro-batch takes at most ``max_files_per_trigger`` new files, so a backlog after
    an outage is worked off in bounded batches rather than one huge one.

    Lines end at ``\\n`` only, so a carriage return stays on its line for the parser to
    drop. A file is identified by its full path: the same name delivered again in another
    folder is another delivery and is read again.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(landing).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def line_table_stream(spark: SparkSession, tables_dir: str, table_name: str = "tick_lines",
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A table of feed lines (``source_file``, ``line``), one Parquet file or a folder of them, as a stream: files
    that are added to it are new lines."""
    reader = spark.readStream.schema("source_file string, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A stream source takes a single file only by a pattern; this one matches nothing else.
    return reader.parquet(f"{tables_dir.rstrip('/')}/[{table_name[0]}]{table_name[1:]}.parquet")


def start_tick_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Parse streaming feed lines exactly as the batch ingest does and append them to the
    Parquet event table at ``out``, partitioned by record type (T, Q, B). Bad lines are
    quarantined in B, never dropped."""
    writer = (
        parse_feed_lines(lines).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("partition").outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out)


def tick_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the feed lines until it has caught up, and return the event table it wrote."""
    root = work_path(spark, "tick_stream")
    query = start_tick_stream(line_table_stream(spark, tables_dir), f"{root}/events", f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/events").select(*EVENT_COLUMNS)
