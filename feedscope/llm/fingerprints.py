"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every distinct shingle hash below a fixed fraction of the
hash range, so it grows with its document, and two documents of very unequal
length can be compared: the hashes below the threshold are the same sample of
either. Fingerprints merge into that of the documents together. Short documents
would keep too few hashes, so at least the ``LEAST`` smallest always stay.

Against a document of over about 500 shingles, a short one is judged by the
eighth of its hashes below the threshold. About 40 shingles are the fewest to
judge so: that leaves five hashes on average, a standard error of up to 0.22, and
none at all in one case of 200. The error falls to 0.1 at 200 shingles. Where no
hash is left, the containment is unknown, not 0.

A fingerprint is the hexadecimal form of the sorted hashes, 16 digits each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from .words import Words, runs, shingles

SHINGLE_WORDS = 5
LEAST = 64
THRESHOLD = np.uint64((1 << 64) // 8)


def _trim(hashes: np.ndarray) -> np.ndarray:
    """What a fingerprint keeps of sorted distinct hashes."""
    return hashes[:max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def _hashes(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def _text(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def sketches(texts: list[str | None]) -> Iterator[str]:
    """The fingerprint of each text.

    A text of fewer than five words is one shingle; one without words, null and
    empty ones included, has an empty fingerprint.
    """
    for run in runs(texts):
        words = Words(run)
        hashes = words.hashes()
        every = shingles(hashes, SHINGLE_WORDS)
        for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
            own = every[a:b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else shingles(hashes[a:b], b - a)[:b - a]
            yield _text(_trim(np.unique(own)))


def merge_sketches(a: str, b: str) -> str:
    """The fingerprint of both documents' shingles together."""
    return _text(_trim(np.union1d(_hashes(a), _hashes(b))))


def sketch_containment(a: str, b: str) -> float | None:
    """Estimated share of the first document's shingles that the second has.

    Both fingerprints are read up to the point to which both are complete. An
    empty one is contained only in another empty one. None if the first has no
    hash up to that point.
    """
    if a == b:
        return 1.0
    a, b = _hashes(a), _hashes(b)
    if not len(a) or not len(b):
        return 0.0
    for x in (a, b):
        # Fewer than LEAST hashes are all there are; more reach to the threshold at least.
        if len(x) >= LEAST:
            end = max(x[-1], THRESHOLD)
            a, b = a[a <= end], b[b <= end]
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else None


@pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint column of a text column."""
    return pd.Series(list(sketches(text.tolist())), dtype="object")


@pandas_udf(StringType())
def merged(left: pd.Series, right: pd.Series) -> pd.Series:
    """Fingerprint column of two documents together."""
    return pd.Series([merge_sketches(a, b) for a, b in zip(left, right, strict=True)], dtype="object")


@pandas_udf(DoubleType())
def containment(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of the left document's shingles that the right one has; null if the fingerprints cannot tell."""
    return pd.Series([sketch_containment(a or "", b or "") for a, b in zip(left, right, strict=True)], dtype="float64")
