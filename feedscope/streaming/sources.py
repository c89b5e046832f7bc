"""Streaming sources for the feed.

Two layouts of landed feed data are read as streams of lines with the
schema ``file_name, line_no, landed_at, value``:

* raw landed text files (what a spooler writes), read whole per file so line
  numbers are exact; the landing time is the file's modification time;
* line records (Parquet with that schema), one folder per landed file, as
  :func:`land_line_records` writes them when replaying an archived line table.

A micro-batch takes all files that have landed since the last one.
``max_files_per_trigger`` bounds it; Spark's file source then takes new files
in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feed import LINE_SCHEMA

# Landed files are never skipped for their age; replays can be days old.
MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    """A stream reader that takes all new files at once unless told otherwise."""
    reader = spark.readStream
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def raw_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw landed text files as a stream of (file_name, line_no, landed_at, value)."""
    raw = (_reader(spark, max_files_per_trigger).format("text").option("wholetext", True)
           .option("maxFileAge", MAX_FILE_AGE).load(folder)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.split("value", "\n", -1).alias("parts")))
    parts = F.col("parts")
    body = F.when((F.size(parts) > 0) & (F.element_at(parts, -1) == ""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (raw.select("file_name", "landed_at", F.posexplode(body).alias("pos", "value"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "landed_at", "value"))


def line_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line records written by :func:`land_line_records`, as a stream."""
    return (_reader(spark, max_files_per_trigger).schema(LINE_SCHEMA)
            .option("maxFileAge", MAX_FILE_AGE).parquet(folder)
            .select("file_name", "line_no", "landed_at", "value"))


def _set_modification_times(spark: SparkSession, folder: str, times_ms: dict[str, int]) -> None:
    """Set each landed file's modification time through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("file_name="):
            continue
        key = jvm.java.net.URLDecoder.decode(name[len("file_name="):].replace("+", "%2B"), "UTF-8")
        if key not in times_ms:
            continue
        for f in fs.listStatus(status.getPath()):
            if f.getPath().getName().endswith(".parquet"):
                fs.setTimes(f.getPath(), times_ms[key], -1)


def land_line_records(spark: SparkSession, lines: DataFrame, folder: str, stamp: bool = False) -> None:
    """Write an archived line table as one folder per landed file.

    With ``stamp`` every file gets its landing time, one by one from the
    driver, so that a stream that takes a few files at a time replays them in
    landing order. A replay in one micro-batch needs no stamps.
    """
    (lines.select("file_name", "line_no", "landed_at", "value")
     .repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .write.mode("errorifexists").partitionBy("file_name").parquet(folder))
    if not stamp:
        return
    landed = lines.groupBy("file_name").agg(F.unix_millis(F.min("landed_at")).alias("t"))
    times = {r.file_name: int(r.t) for r in landed.toLocalIterator()}
    _set_modification_times(spark, folder, times)
