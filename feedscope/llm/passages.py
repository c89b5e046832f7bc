"""Repeated passages in documents, found in a sparse suffix array.

A byte is removed if a string of ``length`` bytes that covers it also starts
earlier in the corpus. Sorting every suffix would shuffle many times the text,
so only suffixes at anchors are sorted. Every string of that length has one
anchor, the place of its least-hashed shorter string, and equal strings have
it at the same place. All strings with one anchor form a unit.

Units are range-partitioned by sampled splitters on the hash of the anchor's
leading bytes, sorted within their range and compared with their neighbours. An
equal neighbour makes the whole unit a repeat. Units that share only the
anchor, and those at the ends of a range, stay open. Excerpts that hold just
their strings go through a second pass with longer anchors, so smaller units;
the few strings that are open after it are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import saved
from ..sources.tables import read_table
from .rows import row_key
from .words import SpanHashes, mixed, runs

LENGTH = 100
_PLACE = np.uint64((1 << 32) - 1)


def anchored_units(texts: list[bytes], length: int, lead: int) -> tuple[np.ndarray, ...]:
    """``(text, anchor, unit, first, last)`` of each unit: the number of its text, the
    hashes of its anchor of ``lead`` bytes and of the whole unit, and its first and
    last string's start."""
    octets, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    if len(octets) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    spans = SpanHashes(octets + np.uint64(1))
    n = len(octets) - lead + 1
    hashes = spans.of(slice(0, n), slice(lead, None))
    # The least hash of each stretch, with its place in the lower half; the first of equal ones.
    least = (hashes & ~_PLACE) | np.arange(n, dtype=np.uint64)
    wide, size = length - lead + 1, 1
    while size < wide:
        step = min(size, wide - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    inside = np.ones(len(least), bool)
    for end in bounds[1:-1].tolist():
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    anchors = (least[starts] & _PLACE).astype(np.int64)
    cut = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1))
    first = starts[np.concatenate(([0], cut + 1))] if len(starts) else starts
    last = starts[np.concatenate((cut, [len(starts) - 1]))] if len(starts) else starts
    anchors = (least[first] & _PLACE).astype(np.int64)
    unit = mixed(spans.of(first, last + length) + ((last - first) * (length + 1) + anchors - first).astype(np.uint64))
    text = np.searchsorted(bounds, first, side="right") - 1
    return text, hashes[anchors], unit, first - bounds[text], last - bounds[text]


def _units(source: DataFrame, length: int, lead: int) -> DataFrame:
    """``(anchor, unit, id, row, start, first, last)`` of each unit in the ``octets`` of
    ``source``; ``first`` and ``last`` count from ``start``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for run in runs(batch["octets"]):
                text, anchor, unit, first, last = anchored_units(run, length, lead)
                own = batch[["id", "row", "start"]].iloc[done + text]
                done += len(run)
                yield pd.DataFrame({"anchor": anchor.astype(np.int64), "unit": unit.astype(np.int64), "id": own["id"].array,
                                    "row": own["row"].array, "start": own["start"].array, "first": first, "last": last})
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(read, f"anchor long, unit long, id {kind}, row long, start int, first int, last int")


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted units of one range: repeats of an equal unit, and open cases.

    The first of equal units is an open case if a different unit has the same
    anchor, or if the anchor reaches an end of the range: then some of its
    strings may stand elsewhere too.
    """
    columns = ["row", "start", "first", "last"]
    before = None  # the last row so far
    waiting = None  # the only distinct unit of the last anchor so far
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if before is None else pd.concat([before, batch])

        def changes(*names: str, rows: pd.DataFrame = rows, whole: bool = before is None) -> np.ndarray:
            """Whether each row of the batch differs from the row before it."""
            out = np.zeros(len(rows) - 1, bool)
            for x in (rows[n].to_numpy() for n in names):
                out |= x[1:] != x[:-1]
            return np.concatenate(([True], out)) if whole else out

        new_anchor, new_unit = changes("anchor"), changes("anchor", "unit")
        # A repeated input row is the same place, not a repeat.
        repeat = ~new_unit & changes("row", "start", "first")
        group = np.cumsum(new_anchor)  # 0 goes on with the anchor of the batch before
        distinct = np.flatnonzero(new_unit)
        units = np.bincount(group[distinct], minlength=group[-1] + 1)
        if before is None:
            units[1] += 1  # the range before may end with this anchor
        else:
            units[0] += 2 if waiting is None else 1
        out = [batch[repeat].assign(repeat=True), batch.iloc[distinct[units[group[distinct]] > 1]].assign(repeat=False)]
        if waiting is not None and units[0] > 1:
            out.append(waiting.assign(repeat=False))
        if units[group[-1]] > 1:
            waiting = None
        elif group[-1] > 0:
            waiting = batch.iloc[distinct[-1:]]
        before = batch.iloc[-1:]
        yield pd.concat(out)[[*columns, "repeat"]]
    if waiting is not None:
        yield waiting.assign(repeat=False)[[*columns, "repeat"]]


def _compared(source: DataFrame, length: int, lead: int) -> DataFrame:
    """Units of ``source`` that are repeats or stay open."""
    order = ["anchor", "unit", "id", "row", "start", "first"]
    units = _units(source, length, lead).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(units.mapInPandas(_compare_neighbours, "row long, start int, first int, last int, repeat boolean"),
                 "compared-units")


def _excerpts(source: DataFrame, compared: DataFrame, length: int) -> DataFrame:
    """The parts of ``source`` that hold the strings of open units, each with its own start."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, starts, parts = [], [], []
            for i, (octets, start, first, last) in enumerate(zip(*(batch[c] for c in ("octets", "start", "first", "last")), strict=True)):
                order = np.argsort(first)
                first, last = first[order], last[order]
                gap = first[1:] > last[:-1] + 1
                for a, b in zip(first[np.append(True, gap)].tolist(), last[np.append(gap, True)].tolist(), strict=True):
                    owner.append(i)
                    starts.append(start + a)
                    parts.append(octets[a:b + length])
            own = batch[["id", "row"]].iloc[owner]
            yield pd.DataFrame({"id": own["id"].array, "row": own["row"].array, "start": starts, "octets": parts})
    units = (compared.where("NOT repeat").groupBy("row", "start")
             .agg(F.collect_list(F.struct("first", "last")).alias("units")))
    return saved(source.join(units.hint("merge"), ["row", "start"])
                 .select("id", "row", "start", "octets", "units.first", "units.last")
                 .mapInPandas(cut, source.select("id", "row", "start", "octets").schema), "excerpts")


def _cut(length: int):
    """Column function: what is left of a text without the marked strings."""
    @pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts, strict=True):
            octets = np.frombuffer(text, np.uint8)
            cover = np.zeros(len(octets) + 1, np.int64)
            if first is not None:
                np.add.at(cover, first, 1)
                np.add.at(cover, last + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            spans = np.diff(gone.astype(np.int8), prepend=0) == 1
            rows.append((octets[~gone].tobytes(), len(octets), int(gone.sum()), int(spans.sum())))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc, kept, n_bytes, n_removed, n_spans)``: each row with its remaining bytes.

    ``doc`` holds the row's own columns, so none of them can clash. Earlier
    means a smaller id, and for equal ids a smaller ``row_key``; null ids come
    first. Rows equal in id and text count as one document and get the same
    result. Null and empty texts have no bytes.
    """
    row, octets = row_key(id_col, text_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    source = docs.select(F.col(id_col).alias("id"), row, F.lit(0).alias("start"), octets.alias("octets"))
    repeats = []
    for lead in (max(1, length // 3), max(1, length * 9 // 10)):
        compared = _compared(source, length, lead)
        repeats.append(compared.where("repeat"))
        source = _excerpts(source, compared, length)
    # With anchors as long as the strings, each string is its own unit.
    strings = saved(_units(source, length, length).drop("unit"), "open-strings")
    place = F.struct("id", "row", "start", "first")
    firsts = (strings.groupBy("anchor").agg(F.min(place).alias("place"), F.max(place).alias("end"))
              .where("place != end").select("anchor", "place"))
    repeats.append(strings.join(firsts, "anchor").where(place != F.col("place")))
    marks = reduce(DataFrame.union, [r.select("row", (F.col("start") + F.col("first")).alias("first"),
                                              (F.col("start") + F.col("last")).alias("last")) for r in repeats])
    marks = saved(marks.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("marks")), "repeats")
    # The repeats grow with the documents, so they are merged in, never broadcast.
    octets = F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).cast("binary")
    return (docs.select(F.struct(*docs.columns).alias("doc"), row).join(marks.hint("merge"), "row", "left")
            .select("doc", _cut(length)(octets, F.col("marks.first"), F.col("marks.last")).alias("cut"))
            .select("doc", "cut.*"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    out = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
