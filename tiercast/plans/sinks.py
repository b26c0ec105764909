"""Writers for recommendation tables and submission files.

Every writer targets a path it is given and never removes anything there: jobs pass a
fresh folder per run (`tiercast.session.run_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as parquet and return the written table (lineage cut at the write)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def joined_clusters(recs: DataFrame, sep: str = " ") -> DataFrame:
    """(id, clusters): a request's clusters in pos order joined by `sep`. Lists hold at
    most five entries, so the per-id collect is bounded."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "cluster")))
    return recs.groupBy("id").agg(
        F.array_join(F.transform(ordered, lambda x: x["cluster"].cast("string")), sep).alias("clusters"))


def submission_lines(recs: DataFrame) -> DataFrame:
    """(line): 'id,c1 c2 c3 c4 c5' per request."""
    return joined_clusters(recs).select(F.concat_ws(",", F.col("id").cast("string"), "clusters").alias("line"))


def write_text(lines: DataFrame, path: str, files: int = 10) -> None:
    """Write one-column text lines in about `files` files. The repartition shuffles only the
    final lines, so the stages before it keep their full parallelism."""
    lines.repartition(files).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, files: int | None = None, header: bool = True) -> None:
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").option("header", header).csv(path)


def write_sorted_text(lines: DataFrame, by: str, path: str, files: int) -> None:
    """Write the `line` column as about `files` text files that are in order of `by` when read one
    after another by name: rows are dealt by ranges, so no task sorts them all."""
    lines.repartitionByRange(files, by).sortWithinPartitions(by).select("line").write.mode("errorifexists").text(path)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): the lines of a folder of text files, counted from 1 over the files by name.
    Large files are read in blocks by many tasks; only the line count of each block is ranked."""
    block = ["file", "start"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    return lines.join(blocks, block).select(
        (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
