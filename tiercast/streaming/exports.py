"""Raw daily exports as a stream of files: an always-appending history table and daily
booking and click counts per cluster.

The source is Structured Streaming's file source over a landing folder of input files
(each with rows file_name, line_no, line), taken oldest first. An export may arrive as several
input files. Every micro-batch goes through `foreachBatch` into the same idempotent batch table
the batch ingestion uses: its rows are parsed, quarantined or de-duplicated against everything
committed before, and written before the commit rows, which name the input files. After a stop,
the restarted stream replays at most the batch in flight; if its checkpoint is lost, it replays
all files. Either way files that are committed are left out, so no line is written twice, and
files that came since are read, so none is lost.

Daily counts follow the same path: each batch writes its (day, cluster) bookings and clicks
over the rows it appended, and the table is the sum over committed batches, so its state is
bounded by days x clusters. A row counts only if its export file is dated at most
`max_late_days` after the row's own day; the rule depends on the row alone, so no
processing-time watermark can make it depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.plans.ingest import BatchTable, append_lines, ingested
from tiercast.sources.history_lines import file_day

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def export_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1,
                  bytes_per_trigger: int | None = None) -> DataFrame:
    """Export lines with `source`, the input file each came in. A micro-batch takes `files_per_trigger`
    files or, if given, as many as fill `bytes_per_trigger`."""
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(LINES_SCHEMA).option(*limit)
            .option("basePath", landing).parquet(landing)
            .select("file_name", "line_no", "line", F.col("_metadata.file_path").alias("source")))


def daily_counts(rows: DataFrame, max_late_days: int = 10) -> DataFrame:
    """(day, hotel_cluster, bookings, clicks) over rows at most `max_late_days` late."""
    day = F.to_date("date_time")
    on_time = F.datediff(file_day(), day) <= max_late_days
    return (rows.where(on_time).groupBy(day.alias("day"), "hotel_cluster")
            .agg(F.count(F.when(F.col("is_booking") == 1, 1)).alias("bookings"),
                 F.count(F.when(F.col("is_booking") != 1, 1)).alias("clicks")))


def run_ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str | None = None,
                      files_per_trigger: int = 1, max_late_days: int = 10, bytes_per_trigger: int | None = None) -> None:
    """Process every file available in `landing` (available-now trigger) and stop. Every micro-batch looks for
    copies in all lines before it, so a backlog of many small files is best taken by `bytes_per_trigger`."""
    def process(batch: DataFrame, _: int) -> None:
        append_lines(spark, batch, root, extra={"daily": lambda rows: daily_counts(rows, max_late_days)})

    query = (export_stream(spark, landing, files_per_trigger, bytes_per_trigger).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint or f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def streamed_history(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], LINES_SCHEMA)
    return ingested(spark, root, empty).select("file_name", "line_no", "date_time", "user_id",
                                               "srch_destination_id", "hotel_cluster")


def streamed_daily_popularity(spark: SparkSession, root: str) -> DataFrame:
    parts = BatchTable(spark, root).read("daily")
    if parts is None:
        return spark.createDataFrame([], "day DATE, hotel_cluster INT, bookings BIGINT, clicks BIGINT")
    return (parts.groupBy("day", "hotel_cluster")
            .agg(F.sum("bookings").alias("bookings"), F.sum("clicks").alias("clicks"))
            .where((F.col("bookings") + F.col("clicks")) > 0))
