"""Starting and stopping streaming queries.

Queries always run with a checkpoint location, so a restart resumes from the
last committed micro-batch. ``available_now`` processes everything present
and stops (a finite replay or a scheduled catch-up); otherwise the query runs
until ``timeout`` seconds pass, like a capture window.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, output_mode: str = "append",
          foreach_batch: Callable | None = None, fmt: str | None = None, path: str | None = None,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
        if path:
            writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(stream: DataFrame, checkpoint: str, timeout: float | None = None, **kwargs) -> StreamingQuery:
    """Start a query and wait until its input is exhausted or ``timeout`` passes,
    then stop it. Errors raised inside the query are re-raised here."""
    query = start(stream, checkpoint, **kwargs)
    try:
        if timeout is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


@contextmanager
def shuffle_partitions(spark, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``.

    A streaming aggregation fixes its number of state partitions from this
    setting at its first run, so size it for the stream before starting it;
    the previous value is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
