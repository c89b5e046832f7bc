"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, from
a forward pass; a text scores the product over its words. The probabilities
are learned by expectation maximisation over the words of labelled documents:
Spark splits the expectation over tasks and only the piece table, whose size
is the vocabulary times the number of languages, reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import saved
from ..sources.tables import read_table
from .words import runs

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
# Labelled documents to learn from, for each language at most about this many.
SAMPLE_DOCS = 400
ROUNDS = 2
# Longest word to learn from; texts are scored with words of any length.
TRAINING_LETTERS = 30
# Mass each piece has before any count, and probability of a letter outside the vocabulary.
PRIOR, UNKNOWN = 0.01, 1e-7
# Scored words kept for reuse within one task.
CACHED_WORDS = 150_000
# Characters of text whose new words are scored together.
RUN_CHARS = 1 << 21
_WORDS = regex.compile(r"\p{L}+")
_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(path: str) -> list[str]:
    """The vocabulary's pieces that can stand in a lower-cased word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p for p in pieces if p == p.lower() and (p == _START or p.removeprefix(_START).isalpha())]


def _prefix_hashes(words: list[str]) -> np.ndarray:
    """Polynomial hashes ``[word, end]`` of all prefixes of words of one length."""
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    hashes = np.zeros((len(words), letters.shape[1] + 1), np.uint64)
    for t in range(letters.shape[1]):
        hashes[:, t + 1] = hashes[:, t] * _BASE + letters[:, t]
    return hashes


class PieceIndex:
    """Numbers of a list of distinct pieces, looked up by hash for many words at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([_prefix_hashes([p])[0, -1] for p in pieces], np.uint64)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]

    def lattice(self, words: list[str]) -> np.ndarray:
        """Piece numbers ``[word, end, length]`` for words of one length.

        Where there is no piece the number is ``size``, and ``size + 1`` for a
        single letter.
        """
        prefixes = _prefix_hashes(words)
        n = prefixes.shape[1] - 1
        grid = np.full((len(words), n, min(n, self.longest)), self.size, np.int32)
        power = np.uint64(1)
        for k in range(1, grid.shape[2] + 1):
            power = np.uint64(int(power) * int(_BASE) % (1 << 64))
            spans = prefixes[:, k:] - prefixes[:, :-k] * power
            at = np.searchsorted(self.hashes, spans)
            at[at == self.size] = 0
            found = self.hashes[at] == spans if self.size else np.zeros(spans.shape, bool)
            grid[:, k - 1:, k - 1] = np.where(found, self.numbers[at] if self.size else 0, self.size + (k == 1))
        return grid


def _forward(grid: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log probability ``[word, language]`` of each word, over all segmentations."""
    n_words, n, longest = grid.shape
    ahead = np.zeros((n + 1, n_words, table.shape[1]))
    ahead[0] = 1
    logs = np.zeros((n + 1, n_words))
    for t in range(1, n + 1):
        for k in range(1, min(t, longest) + 1):
            pieces = grid[:, t - 1, k - 1]
            at = np.flatnonzero(pieces != len(table) - 2)
            # Values are relative to the scale of their own position.
            factor = np.exp(logs[t - k, at] - logs[t - 1, at])[:, None]
            ahead[t, at] += ahead[t - k, at] * table[pieces[at]] * factor
        top = ahead[t].max(axis=1)
        ahead[t] /= top[:, None]
        logs[t] = logs[t - 1] + np.log(top)
    return np.log(np.maximum(ahead[n], 1e-300)) + logs[n][:, None]


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Positions and start-marked words of equal length, in bounded groups."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, 200_000 // (int(lengths[group[0]]) + 1)) if len(group) else 1
        for at in range(0, len(group), step):
            part = group[at:at + step]
            yield part, [_START + words[i] for i in part]


@dataclass
class LanguageModel:
    """Piece probabilities ``[piece, language]``; the last two rows stand for no
    piece and for an unknown letter."""

    languages: list[str]
    pieces: PieceIndex
    table: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        if not self.languages:
            return out
        for part, marked in _by_length(words):
            grid = self.pieces.lattice(marked)
            out[part] = _forward(grid, self.table)
        return out

    def expected_pieces(self, words: list[str], language: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses ``[piece, language]`` over all segmentations of counted words.

        Words are short enough for their probability to be a normal number.
        """
        out = np.zeros_like(self.table)
        for part, marked in _by_length(words):
            grid = self.pieces.lattice(marked)
            lang, n = language[part], grid.shape[1]
            p = self.table[grid, lang[:, None, None]]
            ahead, behind = np.zeros((len(part), n + 1)), np.zeros((len(part), n + 1))
            ahead[:, 0] = behind[:, n] = 1
            steps = [(t, k) for t in range(1, n + 1) for k in range(1, min(t, grid.shape[2]) + 1)]
            for t, k in steps:
                ahead[:, t] += ahead[:, t - k] * p[:, t - 1, k - 1]
            for t, k in reversed(steps):
                behind[:, t - k] += behind[:, t] * p[:, t - 1, k - 1]
            share = counts[part] / ahead[:, n]
            for t, k in steps:
                p[:, t - 1, k - 1] *= ahead[:, t - k] * behind[:, t] * share
            for t, k in ((t, k) for t in range(1, n + 1) for k in range(t + 1, grid.shape[2] + 1)):
                p[:, t - 1, k - 1] = 0
            cells = grid * np.int64(out.shape[1]) + lang[:, None, None]
            out += np.bincount(cells.ravel(), p.ravel(), out.size).reshape(out.shape)
        return out


def _start(languages: list[str], pieces: PieceIndex) -> LanguageModel:
    table = np.full((pieces.size + 2, len(languages)), 1 / max(1, pieces.size))
    table[-2:] = [[0.0], [UNKNOWN]]
    return LanguageModel(languages, pieces, table)


def train(labelled: DataFrame, path: str, text_col: str = "text", lang_col: str = "lang",
          sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn a model from labelled documents.

    For each language about ``sample_docs`` whole documents are taken, chosen
    by a hash of the text. Rows without text or label are left out.
    """
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    pieces = PieceIndex(vocabulary_pieces(path))
    model = _start(languages, pieces)
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    words = saved(sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                  .where(F.length("word").between(1, TRAINING_LETTERS)).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    numbers = {lang: i for i, lang in enumerate(languages)}
    for _ in range(rounds):
        now = model

        def expect(batches: Iterator[pd.DataFrame], now: LanguageModel = now) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(now.table)
            for b in batches:
                total += now.expected_pieces(b["word"].tolist(), b["lang"].map(numbers).to_numpy(np.int64),
                                             b["n"].to_numpy(np.float64))
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": total[piece, lang]})

        uses = (words.mapInPandas(expect, "piece long, lang long, uses double")
                .groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas())
        table = np.full_like(model.table, PRIOR)
        table[uses["piece"], uses["lang"]] += uses["uses"]
        table = table / table[:-2].sum(axis=0)
        table[-2:] = [[0.0], [UNKNOWN]]
        model = LanguageModel(languages, pieces, table)
    return model


def predict(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """``struct<lang, score>``: the most probable language and its posterior.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        # Texts leave Arrow run by run, so that no batch is held as strings too.
        for texts in chain.from_iterable(runs((x.as_py() for x in batch), RUN_CHARS) for batch in batches):
            if len(known) > CACHED_WORDS:
                known, scores = {}, scores[:0]
            coded = [np.fromiter((known.setdefault(w, len(known)) for w in _WORDS.findall(t.lower())), np.int64) for t in texts]
            if len(known) > len(scores):
                new = list(islice(known, len(scores), None))
                scores = np.concatenate((scores, model.score_words(new)))
            langs, best = [], []
            for words in coded:
                if not len(words) or not model.languages:
                    langs.append(UNDETERMINED)
                    best.append(0.0)
                    continue
                total = scores[words].sum(axis=0)
                top = int(total.argmax())
                langs.append(model.languages[top])
                best.append(float(1 / np.exp(total - total[top]).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])
    return identify(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """A model from the labelled documents that are not held out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return train(docs.where(~held_out(F.col("doc_id"))), path)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = predict(F.col("text"), spark, train_on_documents(docs))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
