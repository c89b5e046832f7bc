"""Secrets in documents: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal strings. The
random field tags tokens as begin, inside or outside of a secret by their
shape, the neighbouring words and features of the whole document, and Viterbi
decoding picks the best tags. It adds spans that no pattern has found.

The field scores long tokens with letters and digits wherever they stand, and
every token of six or more characters soon after a word like "key" or "login":
short, letters-only and symbol-bearing passwords look like secrets only there.
All others are outside. An outside tag on both sides makes a run of scored
tokens independent of the rest of the text, so only these runs are decoded.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..sources.tables import read_table

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "model"]

OUTSIDE, BEGIN, INSIDE = range(3)
# Words that announce a secret, also as parts of names such as client_secret.
CREDENTIALS = ["access", "apikey", "auth", "authorization", "bearer", "connection", "cookie", "credential", "credentials", "key", "login",
               "pass", "passcode", "passphrase", "passwd", "password", "private", "pw", "pwd", "secret", "session", "signature", "token"]
_CREDENTIAL = re.compile(rf"(?<![A-Za-z0-9])(?:[A-Za-z]+_)?(?:{'|'.join(CREDENTIALS)})(?![A-Za-z0-9])", re.IGNORECASE)
_AFTER_CREDENTIAL = re.compile(r"""(?:[^\s"'`<>(){}\[\],;:=|&]|&(?!\w{1,30}=)){6,}={0,2}""")
# Elsewhere, tokens of at least this length with letters and digits.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]{12,}={0,2}")
_IDENTIFIER = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_ANNOUNCING = frozenset(CREDENTIALS)
LINKS, QUOTES = [":", "=", "is", "was", "to"], ['"', "'", "`"]
_NEIGHBOUR = re.compile(r"[^\W_]+|[^\w\s]")
_CONTEXT = 40
FEATURES = 1 << 12
TRAINING_LINES = 3000


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def _shape(token: str) -> str:
    """Character classes in order, runs collapsed, at most eight."""
    classes = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", token)))
    return classes[:8]


def token_features(text: str, start: int, end: int, about: list[str]) -> list[int]:
    """Hashed features of one token; ``about`` describes the whole document."""
    token = text[start:end]
    n = len(token)
    spread = -sum(c / n * math.log2(c / n) for c in Counter(token).values())
    before = [w.lower() for w in _NEIGHBOUR.findall(text[max(0, start - _CONTEXT):start])[-4:]]
    after = [w.lower() for w in _NEIGHBOUR.findall(text[end:end + _CONTEXT])[:1]]
    digits = sum(c.isdigit() for c in token)
    # How the token looks and what leads to it count together: "key: Xk3" is a secret, "v2.0: Xk3" is none.
    named = [w for w in before if w in _ANNOUNCING][-1:]
    link = next((w for w in before[::-1] if w not in QUOTES), "")
    link = link if link in LINKS else "named" if link in _ANNOUNCING else "other"
    look = ("letters" if token.isalpha() else "number" if digits == n else "dashed" if re.fullmatch(r"[A-Za-z]+([-_./'][A-Za-z]+)+", token)
            else "symbols" if re.search(r"[^\w.+/=-]", token) else "mixed")
    look += f" {min(n // 5, 5)}" + (" capitals" if token[1:] != token[1:].lower() else "")
    names = ["bias", f"shape {_shape(token)}", f"classes {len(re.findall('[a-z]+|[A-Z]+|[0-9]+', token)) * 8 // n}",
             f"length {min(n // 8, 8)}", f"spread {int(spread * 2)}", f"digits {digits * 5 // n}",
             f"dots {min(token.count('.'), 3)}", f"slashes {min(token.count('/'), 3)}", f"dashes {min(token.count('-'), 5)}",
             f"hex {set(token) <= set('0123456789abcdef')}", f"first {token[:3]}",
             f"look {look} {bool(named)}", f"link {link} {look} {bool(named)}", f"quoted {before[-1:] and before[-1] in QUOTES} {look} {bool(named)}",
             f"identifier {bool(_IDENTIFIER.fullmatch(token))}", *([f"ending {token[-3:].lower()}"] if token.isalpha() else []),
             *(f"near {w}" for w in before), *(f"before {w}" for w in before[-1:]), *(f"after {w}" for w in after), *about]
    return [crc32(x.encode("utf-8", "surrogatepass")) % FEATURES for x in names]


def document_features(text: str, tokens: int) -> list[str]:
    """Features that all tokens of a document share."""
    signs = sum(map(text.count, "={}();"))
    return [f"document signs {min(5, signs * 200 // (len(text) + 1))}", f"document tokens {min(5, tokens * 1000 // (len(text) + 1))}"]


def scored_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of the tokens that the field scores, in order."""
    near: list[tuple[int, int]] = []
    for m in _CREDENTIAL.finditer(text):
        at, stop = max(m.end(), near[-1][1] if near else 0), m.end() + _CONTEXT
        while at < stop and (t := _AFTER_CREDENTIAL.search(text, at, stop)):
            # The search ends within a long token, so the whole of it is read from its start.
            a, at = (_AFTER_CREDENTIAL.match(text, t.start()) or t).span()
            # A full stop or question mark at the end belongs to the sentence.
            near.append((a, a + len(text[a:at].rstrip(".?"))))
    near = [(a, b) for a, b in near if b - a >= 6 and not _CREDENTIAL.fullmatch(text, a, b)]
    found, k = [], 0
    for a, b in (m.span() for m in _TOKEN.finditer(text)):
        while k < len(near) and near[k][1] <= a:
            found.append(near[k])
            k += 1
        if k == len(near) or b <= near[k][0]:
            found.append((a, b))
    return found + near[k:]


def token_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of scored tokens with nothing but white space between them."""
    runs: list[list[tuple[int, int]]] = []
    for a, b in scored_tokens(text):
        if runs and text[runs[-1][-1][1]:a].isspace():
            runs[-1].append((a, b))
        else:
            runs.append([(a, b)])
    return runs


@dataclass
class SecretField:
    """Weights ``emit[feature, tag]`` and ``move[tag, tag]`` of the random field."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: list[list[int]]) -> list[int]:
        """Most probable tags of a run of tokens between two outside ones."""
        best, back = self.move[OUTSIDE].copy(), []
        for i, f in enumerate(features):
            if i:
                paths = best[:, None] + self.move
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + self.emit[f].sum(axis=0)
        tags = [int((best + self.move[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret that the field finds in a text."""
        runs = token_runs(text)
        about = document_features(text, sum(map(len, runs))) if runs else []
        out: list[tuple[int, int]] = []
        for run in runs:
            inside = False
            for (a, b), tag in zip(run, self.decode([token_features(text, a, b, about) for a, b in run]), strict=True):
                if tag == INSIDE and inside:
                    out[-1] = (out[-1][0], b)
                elif tag != OUTSIDE:
                    out.append((a, b))
                inside = tag != OUTSIDE
        return out


def training_lines(n: int = TRAINING_LINES, seed: int = 7) -> list[tuple[str, list[tuple[int, int]]]]:
    """Invented lines with the places of their secrets. None of the keys is real."""
    rng = random.Random(seed)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-"]
    words = ("the of and to in is for with on at from by that this it as are was be or an data file user page value "
             "der die und mit von el la de que y le les des une pour").split()
    plain = ("about access accounts administrator again allowed already always another application authentication because before "
             "between browser cannot changed character characters company complete configuration connection correct countries "
             "customer default department different disabled documentation during empty enabled encrypted english environment "
             "everyone example expired features finally following government hardware history however important incorrect "
             "infrastructure installation invalid language manager market minutes missing months national nothing number official "
             "online optional outside parameter people permission player please private problem provided public question "
             "received refused rejected required research responsible results safety season secure security server service "
             "several should simple something stored strategy string strong student success support system through together "
             "understanding unknown update username verification version website without").split()
    parts = ("apple battery blue bird cat cloud correct dog dragon fire fish green happy horse house king lemon light lion love magic "
             "monkey moon orange purple rain red river rocket silver sky snow staple star stone storm summer sun tiger tree water "
             "white winter wolf yellow").split()
    signs = "!@#$%^*?"

    def word() -> str:
        return rng.choice(words) if rng.random() < 0.5 else "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(3, 14)))

    def long_secret() -> str:
        prefix = rng.choice(["", "", "", "sk_live_", "ghp_", "xoxb-", "AIza", "eyJ"])
        return prefix + "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(16, 64))) + rng.choice("0123456789")

    def password() -> str:
        """What people choose: words with a number, signs or letters swapped, passphrases, random letters."""
        one, two = rng.sample(parts, 2)
        number = str(rng.choice([rng.randrange(10, 100), rng.randrange(1950, 2030), rng.randrange(1000)]))
        swapped = one.translate(str.maketrans({"a": "4", "e": "3", "i": "1", "o": "0"}))
        made = rng.choice([
            one.capitalize() + number, one + number + rng.choice(signs), one + two + number, swapped.capitalize() + two[:4] + rng.choice(signs),
            one + rng.choice(signs) + two + number, rng.choice(["", "-", "_", "."]).join(rng.sample(parts, 4)), "".join(rng.sample(parts, 3)),
            "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(7, 13))) + number[0],
            "".join(rng.choices(string.ascii_letters + string.digits + signs, k=rng.randrange(8, 15))) + rng.choice("#@7x"),
            "".join(rng.choices(string.ascii_letters, k=rng.randrange(10, 20)))])
        return made if len(made) >= 6 else made + number + "77"

    def fingerprint() -> str:
        """Identifiers and checksums, which are public."""
        digits = "".join(rng.choices("0123456789abcdef", k=40))
        return rng.choice([f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:32]}", digits[:rng.choice([7, 8, 12, 16, 20, 40])]])

    def harmless() -> str:
        d = rng.randrange
        return rng.choice([
            lambda: f"{word()}.{d(100)}@mail{d(9)}.example.com", lambda: f"https://www.{word()}.com/{word()}/{d(10000)}?page={d(90)}",
            lambda: f"{word()}-{word()}-{d(2030)}", lambda: f"{word()}_{word()}_v{d(9)}.{d(9)}.tar.gz", lambda: f"mail{d(9)}.example.com",
            lambda: f"2026-0{d(1, 9)}-{d(10, 28)}T{d(10, 23)}:{d(10, 59)}", lambda: f"{word()}{d(10000)}{word()}", lambda: f"{word()}/{word()}/{word()}{d(99)}",
            lambda: f"{word()}.{word()}.{word()}{d(9)}", lambda: "".join(rng.choices("0123456789", k=16)) + word(),
            lambda: rng.choice(["commit ", "id ", "id: ", "sha ", "revision ", "build=", "checksum: ", "see ", "session ", ""]) + fingerprint()])()

    def sentence() -> str:
        """Ordinary words after one that often announces a secret."""
        link = rng.choice([" ", " ", " ", " is ", " was ", ": ", " = ", " to ", " for ", " of the ", " and ", "-"])
        end = rng.choice(plain) if rng.random() < 0.8 else f"{rng.choice(plain)}{rng.choice('-/_')}{rng.choice(plain)}"
        return rng.choice(CREDENTIALS) + link + " ".join([end.capitalize() if rng.random() < 0.2 else end, *rng.sample(plain, rng.randrange(4))])

    lines = []
    for _ in range(n):
        line, spans = " ".join(word() for _ in range(rng.randrange(1, 9))), []
        for _ in range(rng.randrange(1, 3)):
            kind = rng.random()
            if kind < 0.5:
                short = kind < 0.25
                lead = rng.choice(CREDENTIALS)
                lead = rng.choice([lead, lead, lead.capitalize(), f"{rng.choice(parts)}_{lead}", f"{rng.choice(CREDENTIALS)} {lead}"])
                link = rng.choice([": ", "=", ' = "', " is ", ":", ": '", " was ", " to "] if short else [" ", ": ", "=", ' = "', " is ", ":"])
                line += " " + (lead + link if short or rng.random() < 0.8 else "")
                start = len(line)
                line += password() if short else "\n".join(long_secret() for _ in range(1 if rng.random() < 0.9 else 3))
                spans.append((start, len(line)))
                line += rng.choice(["", '"', ";", ","])
            else:
                line += " " + (harmless() if kind < 0.75 else sentence())
            # A comma keeps what follows from reading as part of the same announcement.
            line += rng.choice(["", ",", "."]) + "".join(" " + rng.choice(plain if rng.random() < 0.5 else words) for _ in range(rng.randrange(1, 6)))
        lines.append((line, spans))
    return lines


@lru_cache(maxsize=1)
def train(lines: int = TRAINING_LINES, steps: int = 150) -> SecretField:
    """Fit the field by maximum likelihood on invented lines; takes a few seconds."""
    sequences = []
    for text, spans in training_lines(lines):
        runs = token_runs(text)
        about = document_features(text, sum(map(len, runs)))
        for run in runs:
            tags = []
            for a, b in run:
                span = next((s for s in spans if s[0] <= a and b <= s[1]), None)
                tags.append(OUTSIDE if span is None else BEGIN if a == span[0] else INSIDE)
            sequences.append(([token_features(text, a, b, about) for a, b in run], tags))
    longest, most = max(len(t) for _, t in sequences), max(len(f) for fs, _ in sequences for f in fs)
    # Padding has a feature without weight and is held outside.
    at = np.full((len(sequences), longest, most), FEATURES)
    tags, real = np.zeros((len(sequences), longest), int), np.zeros((len(sequences), longest), bool)
    for i, (features, own) in enumerate(sequences):
        for t, (f, tag) in enumerate(zip(features, own, strict=True)):
            at[i, t, :len(f)], tags[i, t], real[i, t] = f, tag, True
    at = at[real]
    emit, move = np.zeros((FEATURES + 1, 3)), np.zeros((3, 3))
    closed = np.where(real[:, :, None], 0.0, [0.0, -1e9, -1e9])
    moments = [np.zeros_like(x) for x in (emit, emit, move, move)]

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    for step in range(1, steps + 1):
        score = closed.copy()
        score[real] += emit[at].sum(axis=1)
        ahead, behind = [move[OUTSIDE] + score[:, 0]], [np.broadcast_to(move[:, OUTSIDE], score[:, 0].shape)]
        for t in range(1, longest):
            ahead.append(total(ahead[-1][:, :, None] + move, 1) + score[:, t])
            behind.insert(0, total(move + (score[:, -t] + behind[0])[:, None, :], 2))
        whole = total(ahead[-1] + behind[-1], 1)
        emit_up, move_up, errors = -0.01 * emit, -0.01 * move, np.empty_like(score)
        for t in range(longest):
            share = np.exp(ahead[t] + behind[t] - whole[:, None])
            errors[:, t] = np.eye(3)[tags[:, t]] - share
            if t:
                pair = np.exp(ahead[t - 1][:, :, None] + move + (score[:, t] + behind[t])[:, None, :] - whole[:, None, None])
                move_up -= pair.sum(axis=0)
                np.add.at(move_up, (tags[:, t - 1], tags[:, t]), 1)
        np.add.at(move_up, (OUTSIDE, tags[:, 0]), 1)
        np.add.at(move_up, (tags[:, -1], OUTSIDE), 1)
        move_up[OUTSIDE] -= np.exp(ahead[0] + behind[0] - whole[:, None]).sum(axis=0)
        move_up[:, OUTSIDE] -= np.exp(ahead[-1] + behind[-1] - whole[:, None]).sum(axis=0)
        for tag in range(3):
            emit_up[:, tag] += np.bincount(at.ravel(), np.repeat(errors[real][:, tag], most), FEATURES + 1)
        emit_up[FEATURES] = 0
        for k, (weights, up) in enumerate(((emit, emit_up), (move, move_up))):
            mean, square = moments[2 * k], moments[2 * k + 1]
            mean += 0.1 * (up - mean)
            square += 0.01 * (up ** 2 - square)
            weights += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SecretField(emit[:FEATURES], move)


def find_secrets(text: str | None, field: SecretField) -> list[tuple[str, int, int]]:
    """All spans of a text by start and then kind; those of the field touch no pattern match."""
    text = text or ""
    base = pattern_spans(text)
    added = [("model", a, b) for a, b in field.spans(text) if all(b <= s or e <= a for _, s, e in base)]
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                               StructField("end", IntegerType())]))


def secret_spans(text: Column, field: SecretField) -> Column:
    """``array<struct<kind, start, end>>`` of a text column, in code points; null texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py(), field)] for t in texts], kind)
    return scan(text)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: pattern counts and digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text"), train()).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "model")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                       F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
