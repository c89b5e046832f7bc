"""Vectors compressed to one short code per part, by codebooks learned on whole numbers.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of its position's codebook. The search runs on Walsh-Hadamard
transforms, which keep squared distances up to a constant factor and gather
the slow changes of a part in few leading terms. Terms are added in sequency
order; an entry whose sum already exceeds the distance of a good entry is out.

Everything is whole-number arithmetic in 64 bits: results are exact and do not
depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved
from ..sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are held within this bound, so that no sum of squares leaves 64 bits.
LIMIT = 1 << 24
# Terms added at a time before entries are struck out.
_TERMS = 8
_ROWS = 1024


def walsh_hadamard(size: int) -> np.ndarray:
    """The transform of ``size`` terms (a power of two), ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (np.diff(matrix, axis=1) != 0).sum(axis=1)
    return matrix[np.argsort(changes)]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Each row, filled up with zeros to a power of two, and transformed."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    return np.pad(parts, ((0, 0), (0, size - parts.shape[1]))) @ walsh_hadamard(size)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index, squared distance)`` of the nearest entry of ``book`` for each row, the first of equals."""
    entries = transformed(book)
    size = entries.shape[1]
    found, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), _ROWS):
        terms = transformed(parts[at:at + _ROWS])
        sums = np.zeros((len(terms), len(entries)), np.int64)
        for i in range(min(_TERMS, size)):
            sums += (terms[:, i, None] - entries[:, i]) ** 2
        # The whole distance of the entry that leads so far bounds that of the nearest one.
        lead = sums.argmin(axis=1)
        bound = ((terms - entries[lead]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        left = sums[row, entry]
        for i in range(_TERMS, size, _TERMS):
            left += ((terms[row, i:i + _TERMS] - entries[entry, i:i + _TERMS]) ** 2).sum(axis=1)
            stay = left <= bound[row]
            row, entry, left = row[stay], entry[stay], left[stay]
        # The leading entry always stays, so every row has a first pair; pairs are in order of row and entry.
        first = np.searchsorted(row, np.arange(len(terms)))
        best = np.minimum.reduceat(left, first) if len(terms) else left
        hit = np.flatnonzero(left == best[row])
        hit = hit[np.searchsorted(row[hit], np.arange(len(terms)))]
        found[at:at + _ROWS], errors[at:at + _ROWS] = entry[hit], best // size
    return found, errors


def whole_numbers(vectors: pa.Array, width: int, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors are filled up with zeros to ``width``."""
    sizes = np.diff(np.asarray(vectors.offsets))
    values = np.clip(np.floor(np.asarray(vectors.flatten(), np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _refined(vectors: DataFrame, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused ones stay."""
    parts, width = len(books), books[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, len(books[0]), width + 1), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0), parts * width, scale)
            for p, book in enumerate(books):
                own = rows[:, p * width:(p + 1) * width]
                np.add.at(sums[p], nearest(own, book)[0], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(entry, pa.int64()),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    total = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)])
    books = [b.copy() for b in books]
    # One row for each entry of each codebook at most.
    for r in (vectors.mapInArrow(add_up, "part long, entry long, sums array<long>")
              .groupBy("part", "entry").agg(total.alias("sums")).toLocalIterator()):
        books[r.part][r.entry] = np.array(r.sums[:-1], np.int64) // r.sums[-1]
    return books


def learn_codebooks(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> list[np.ndarray]:
    """One codebook for each part position, an entry a row.

    They start as the parts of the ``entries`` vectors with the smallest ids,
    null ids last and equal ids by their components, and are refined ``rounds``
    times on all vectors. Vectors that are null or hold null or non-finite
    components are left out. The longest vector, rounded up to whole parts,
    sets the width; shorter ones are filled up with zeros.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    width = -(-(longest or 1) // parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = whole_numbers(first.column(0).combine_chunks(), parts * width, scale)
    books = [start[:, p * width:(p + 1) * width] for p in range(parts)]
    for _ in range(rounds if len(start) else 0):
        books = _refined(rows.select("vector"), books, scale)
    return books


def encode_vectors(rows: DataFrame, books: list[np.ndarray], vector_col: str = "embedding",
                   scale: int = SCALE) -> DataFrame:
    """``(row, code, error)``: each row of ``rows`` as a struct, the entries nearest to its parts and their squared distance.

    ``code`` has two hexadecimal digits a part, or more if a codebook has over
    256 entries. Rows without a usable vector are left out.
    """
    width = books[0].shape[1]
    digits = max(2, len(f"{max(len(books[0]) - 1, 0):x}"))

    @arrow_udf("code string, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        whole = whole_numbers(vectors, len(books) * width, scale)
        found = [nearest(whole[:, p * width:(p + 1) * width], book) for p, book in enumerate(books)]
        codes = ["".join(f"{i:0{digits}x}" for i in code) for code in zip(*(f[0].tolist() for f in found), strict=True)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(f[1] for f in found), pa.int64())],
                                          ["code", "error"])

    return (rows.where(_usable(F.col(vector_col)))
            .select(F.struct(*rows.columns).alias("row"), encode(F.col(vector_col)).alias("found"))
            .select("row", "found.*"))


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label."""
    rows = read_table(spark, data_dir, "embeddings")
    books = learn_codebooks(rows)
    coded = saved(encode_vectors(rows, books).select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    # Written first, so that Spark knows the size of the sums when it chooses the join.
    sums = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "same")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
