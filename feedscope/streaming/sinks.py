"""Idempotent micro-batch sinks for ``foreachBatch``.

Every micro-batch is written to its own folder ``batch_id=N`` with overwrite,
so a batch replayed after a failure replaces its earlier attempt instead of
adding to it; together with the query checkpoint this gives exactly-once
results. Readers then interpret the batch folders:

* ``latest_snapshot``: the rows of the last batch (a leaderboard republished
  whole after each batch).

:class:`KeyedTable` keeps one row per key instead, for tables fed with changed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch
    to ``path/batch_id=N``, replacing any earlier attempt of the same batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by the last committed micro-batch, none if it wrote none."""
    last = previous_batch(spark, path, 1 << 62, schema)
    return spark.createDataFrame([], schema) if last is None else last


def previous_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """Rows written by the latest committed micro-batch before ``batch_id``.

    Batch ids are consecutive, so the folder of ``batch_id - 1`` is read
    directly; only when it is missing is the folder listed for the latest
    earlier batch. The cost does not grow with the age of the stream.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if batch_id <= 0 or not fs.exists(root):
        return None

    def committed(b: int) -> bool:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={b}/_SUCCESS"))

    best = batch_id - 1 if committed(batch_id - 1) else None
    if best is None:
        ids = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("batch_id=") and int(name[9:]) < batch_id and committed(int(name[9:])):
                ids.append(int(name[9:]))
        best = max(ids) if ids else None
    if best is None:
        return None
    return spark.read.schema(schema).parquet(f"{path}/batch_id={best}")


class KeyedTable:
    """A table of one row per key, upserted by micro-batches.

    A batch writes its changed rows to one of ``every`` slots. When these are
    full, all rows are merged into a base with one row per key, and the slots
    behind it are emptied. So the table takes no more space than its keys and
    the last few batches. Each row carries the batch that wrote it and the
    latest row of a key counts, so a batch replayed after a failure at any
    point gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, every: int = 10):
        self.spark, self.path, self.key, self.every = spark, path, key, every
        self.columns = [c.split()[0] for c in schema.split(", ")]
        self.schema = f"{schema}, batch_id bigint"

    def _slot(self, i: int) -> str:
        return f"{self.path}/slot={i}"

    def _complete(self) -> list[int]:
        """The slots written to their end; the last two of all hold the base in turn."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        marks = [jvm.org.apache.hadoop.fs.Path(f"{self._slot(i)}/_SUCCESS") for i in range(self.every + 2)]
        return [i for i, mark in enumerate(marks) if mark.getFileSystem(conf).exists(mark)]

    def _rows(self, slots: list[int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[self._slot(i) for i in slots])
        latest = F.max_by(F.struct(*rows.columns), "batch_id").alias("latest")
        return rows.groupBy(self.key).agg(latest).select("latest.*")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of a batch; a ``foreachBatch`` function."""
        (batch.select(*self.columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(self._slot(batch_id % self.every)))
        if batch_id % self.every == self.every - 1:
            self._compact()

    def _compact(self) -> None:
        complete = self._complete()
        bases = [self.every, self.every + 1]
        last = {i: self._rows([i]).agg(F.max("batch_id")).first()[0] for i in bases if i in complete}
        # The base to replace is missing, unfinished, empty or older than the other.
        target = min(bases, key=lambda i: -1 if last.get(i) is None else last[i])
        behind = [i for i in complete if i != target]
        self._rows(behind).write.mode("overwrite").parquet(self._slot(target))
        for i in behind:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._slot(i))

    def read(self) -> DataFrame:
        return self._rows(self._complete()).select(*self.columns)
