"""Byte-pair encoding with a pair occurrence index, and decoding.

The distinct words of a partition are encoded together. An index maps every
mergeable pair to all positions where it stands; pairs are merged in ascending
rank, each at all its positions, and the lists of the neighbouring pairs are
updated. Words do not touch each other, so each ends up as if encoded alone.

The vocabulary file is the JSON form of a byte-level BPE with word-end marks
and case folding. It is read on the driver and broadcast; its size is fixed.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..sources.tables import read_table
from .words import runs

VOCABULARY = "word_bpe_49k.json"
# Encoded pieces kept for reuse within one task.
CACHED_PIECES = 100_000
# Characters of text whose new pieces are encoded together.
RUN_CHARS = 1 << 20


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class _Known(dict):
    """Numbers for the pieces of text met so far, with the token ids of each."""

    def __init__(self):
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """The ids of the new pieces, in the order they were met."""
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))
        self.new = []


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int32)
        self.final = np.array([vocab[x + mark] for x in letters], np.int32)
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self.span = max(vocab.values()) + 1
        pairs = np.array([a * self.span + b for a, b, _ in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def split(self, pieces: list[str]) -> list[list[str]]:
        """The words of each piece in order; special tokens stand as themselves."""
        joined = "\n".join(pieces)
        if not any(s in joined for s in self.special):
            return [[p] if p.isalpha() else self.words(p) for p in self._fold(joined).split("\n")]
        return [list(chain.from_iterable([x] if x in self.special else self.words(self._fold(x))
                                         for x in self.marks(piece))) for piece in pieces]

    @staticmethod
    def _fold(text: str) -> str:
        # Letters fold one by one, so a final sigma is folded like any other.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; -1 where there is none."""
        pairs = left * np.int64(self.span) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each.

        ``symbols`` holds the current token at its first byte and -1 at the
        bytes it has taken over; ``after`` and ``before`` link the tokens of a
        word.
        """
        special = {i: self.special[w] for i, w in enumerate(words) if w in self.special}
        data = [b"-" if i in special else w.encode("utf-8", "surrogatepass") for i, w in enumerate(words)]
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
        if not len(ends):
            return np.zeros(0, np.int32), ends
        octets = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[octets]
        symbols[ends - 1] = self.final[octets[ends - 1]]
        symbols[[ends[i] - 1 for i in special]] = list(special.values())
        after, before = np.arange(1, len(symbols) + 1, dtype=np.int32), np.arange(-1, len(symbols) - 1, dtype=np.int32)
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))] = -1

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(first: np.ndarray) -> None:
            """File the pairs that start at these positions under their ranks."""
            ranks = self._ranks(symbols[first], symbols[after[first]])
            first, ranks = first[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            first, ranks = first[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in places:
                        places[rank] = []
                        heappush(active, rank)
                    places[rank].append(first[a:b])

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heappop(active)
            found = places.pop(rank)
            left, right, merged = self.merges[rank]
            first = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            second = after[first]
            whole = (second >= 0) & (symbols[first] == left) & (symbols[second] == right)
            first, second = first[whole], second[whole]
            if left == right and len(first) > 1:
                # In a run of equal symbols every other pair is free, from the left.
                free, taken = [], -1
                for i, (a, b) in enumerate(zip(first.tolist(), second.tolist(), strict=True)):
                    if a != taken:
                        free.append(i)
                        taken = b
                first, second = first[free], second[free]
            symbols[first], symbols[second] = merged, -1
            following = after[second]
            after[first] = following
            linked = following >= 0
            before[following[linked]] = first[linked]
            previous = before[first]
            index(np.union1d(first[linked], previous[previous >= 0]))
        counts = np.add.reduceat(symbols >= 0, np.concatenate(([0], ends[:-1])), dtype=np.int64)
        return symbols[symbols >= 0].astype(np.int32), counts

    def encode(self, texts: list[str], known: _Known) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each.

        Texts are cut at spaces first: no word spans one, so equal pieces
        between spaces have equal ids and each distinct one is encoded once.
        """
        pieces = [np.fromiter(map(known.__getitem__, text.replace("\n", " ").split(" ")), np.int64) for text in texts]
        if known.new:
            words = self.split(known.new)
            per_piece = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
            ids, counts = self.encode_words(list(chain.from_iterable(words)))
            ends = np.concatenate(([0], np.cumsum(counts)))[per_piece]
            known.add(ids, np.diff(ends))
        lengths = known.lengths[np.concatenate(pieces)]
        skip = np.repeat(known.starts[np.concatenate(pieces)] - np.cumsum(lengths) + lengths, lengths)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, pieces)])]
        return known.ids[skip + np.arange(len(skip))], np.diff(ends)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by single spaces."""
        return " ".join(self.names[ids])


def load(spark: SparkSession, path: str):
    """Broadcast the encoder for a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairs(f.read()))


def coded(text: Column, vocabulary) -> Column:
    """``struct<ids, decoded>``: token ids of a text column and the text that they stand for.

    Both steps share a Python worker, so the ids are held only once. Null
    texts have no ids.
    """
    @arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Known()
        # Every run is returned on its own, so that no batch is held as ids and strings too.
        for run in chain.from_iterable(runs((x.as_py() for x in batch), RUN_CHARS) for batch in batches):
            ids, lengths = vocabulary.value.encode(run, known)
            ends = np.cumsum([0, *lengths])
            decoded = [vocabulary.value.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends.astype(np.int32), ids), pa.array(decoded, pa.string())],
                                             ["ids", "decoded"])
            if len(known) > CACHED_PIECES:
                known = _Known()
    return encode(text)


def encode_documents(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``(doc, ids, decoded)``: each row with the token ids of its whole text and their text.

    ``doc`` holds the row's own columns, so none of them can clash. Null and
    empty texts have no ids.
    """
    vocabulary = load(docs.sparkSession, path)
    out = docs.select(F.struct(*docs.columns).alias("doc"), coded(F.col(text_col), vocabulary).alias("coded"))
    return out.select("doc", "coded.ids", "coded.decoded")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    out = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return out.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
