"""Access to the Parquet tables a job reads.

Jobs take the folder that holds the tables as an argument; this module only
joins the folder and the table name, so any storage URI Spark can read works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def with_parallelism(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's default parallelism when its scan has
    fewer splits than that (a small file with one row group), so per-row
    parsing uses every core. Inputs that already have enough splits, as any
    large table does, are returned unchanged with no shuffle added."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
