"""Hashes of words and word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
# Word characters of UTF-8 text, A-Z lower-cased; all others become 0.
_FOLD = np.zeros(256, np.uint8)
_FOLD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_FOLD[65:91] = range(97, 123)
# Everything but ASCII white space, A-Z lower-cased. A zero byte becomes one that UTF-8 never uses.
NO_SPACE = np.arange(256, dtype=np.uint8)
NO_SPACE[0] = 255
NO_SPACE[[32, *range(9, 14)]] = 0
NO_SPACE[65:91] = range(97, 123)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    hashes = (hashes ^ (hashes >> _HALF)) * _MIX
    hashes = (hashes ^ (hashes >> _HALF)) * _MIX
    return hashes ^ (hashes >> _HALF)


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    return _powers(1 << max(0, n - 1).bit_length(), base)[:n]


class SpanHashes:
    """Hashes of any span of a byte string in constant time."""

    def __init__(self, octets: np.ndarray):
        total = np.cumsum(octets * powers(len(octets)), dtype=np.uint64)
        self.total = np.concatenate((np.zeros(1, np.uint64), total))
        # Dividing by the power at the start makes the hash independent of the place.
        self.back = powers(len(octets) + 1, pow(_BASE, -1, 1 << 64))

    def of(self, starts, ends) -> np.ndarray:
        """Hash of each span; index arrays or slices of equal length."""
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])


def runs(texts: Iterable[str | bytes | None], most: int = 1 << 18) -> Iterator[list]:
    """Whole texts in runs of about ``most`` characters or bytes; null is an empty string."""
    run, size = [], 0
    for text in texts:
        run.append("" if text is None else text)
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


class Words:
    """The words of a run of texts: letters, digits and all characters beyond
    ASCII, with A-Z lower-cased. ``bounds[i]:bounds[i + 1]`` are those of text i.
    ``fold`` gives the letter that each byte becomes, 0 between words."""

    def __init__(self, texts: list[str], fold: np.ndarray = _FOLD):
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        octets = np.frombuffer(b"\n".join([b"", *data, b""]), np.uint8)
        self.letters = fold[octets]
        inside = self.letters > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, np.cumsum([1, *(len(d) + 1 for d in data)]))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return SpanHashes(self.letters).of(self.starts, self.ends)

    def text(self, a: int, b: int) -> str:
        """Words a to b, joined by single spaces."""
        return " ".join(self.letters[s:e].tobytes().decode("utf-8", "surrogatepass")
                        for s, e in zip(self.starts[a:b], self.ends[a:b], strict=True))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; empty if there are fewer words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i, scale in enumerate(powers(size + 1)[1:]):
        out += hashes[i:i + n] * scale
    return mixed(out)
