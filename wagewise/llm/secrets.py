"""Secret scan: known credential formats, and strings that only a random generator makes.

Known formats are matched by pattern. Any other long token is put to a battery
of tests against the alphabet of its inferred encoding: chi-squared uniformity,
runs above and below the middle of the alphabet, and serial correlation. A token
that passes as random draws may still be ordinary text, the more so the shorter
it is. So its pairs of neighbouring characters are also tested against those of
the corpus's own short tokens: the likelihood ratio of ordinary text to random
draws bounds the chance that ordinary text looks so random, and is the token's
p-value. The false discovery rate over a text's tokens is held by the
Benjamini-Hochberg rule, weighted by length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm.texts import as_bytes, map_texts, slices

MIN_RANDOM_CHARS = 20
# Least p-value at which a token still passes as uniform random draws.
UNIFORM_LEVEL = 0.01
FALSE_DISCOVERY_RATE = 0.001

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % MIN_RANDOM_CHARS)

_ENCODINGS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "small": "abcdefghijklmnopqrstuvwxyz",
    "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_LETTER_SETS = {name: frozenset(letters) for name, letters in _ENCODINGS.items()}
# Characters of tokens by number; 0 is whatever stands between tokens.
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_SIZE = len(_CHARACTERS) + 1
_CODES = np.zeros(256, np.int64)
_CODES[list(_CHARACTERS.encode())] = np.arange(1, _SIZE)


def _alphabet(token: str) -> str | None:
    """The characters of the token's inferred encoding."""
    return next((_ENCODINGS[k] for k, s in _LETTER_SETS.items() if s.issuperset(token)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(token: str) -> float:
    """The least of the battery's p-values under uniform random draws from the inferred encoding, times their number."""
    letters = _alphabet(token)
    if letters is None:
        return 0.0
    n, size = len(token), len(letters)
    codes = [letters.index(c) for c in token]
    chi = sum(codes.count(c) ** 2 for c in set(codes)) * size / n - n
    uneven = math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n) / math.sqrt(2)) / 2
    high = [2 * c >= size for c in codes]
    ups = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 1 + 2 * ups * (n - ups) / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    run_p = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    middle = (size - 1) / 2
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:], strict=False))
    serial_p = _two_sided(serial / (math.sqrt(n - 1) * (size**2 - 1) / 12))
    return min(1.0, 3 * min(uneven, run_p, serial_p))


def count_pairs(texts: list[bytes]) -> np.ndarray:
    """How often each character follows each other one in tokens too short to be judged, their bounds included."""
    codes = _CODES[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    inside = np.concatenate([[False], codes > 0, [False]])
    bounds = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    for a, b in bounds[bounds[:, 1] - bounds[:, 0] >= MIN_RANDOM_CHARS]:
        codes[a:b] = 0
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE**2)


def ordinary_pairs(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The logarithm of each character's chance after each other one, in the short tokens of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**2, np.int64)
        for batch in batches:
            for _, texts in slices(batch, as_bytes(batch.column(0))):
                total += count_pairs(texts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    counted = docs.select(text_column).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect()
    return log_chances(dict(map(tuple, counted)))


def log_chances(counts: dict[int, int]) -> np.ndarray:
    table = np.ones(_SIZE**2)
    table[list(counts)] += list(counts.values())
    table = table.reshape(_SIZE, _SIZE)
    table[0, 0] = 0.5  # a token has a first character
    return np.log(table / table.sum(1, keepdims=True))


def ordinary(token: str, pairs: np.ndarray) -> float:
    """At most the chance that a token of ordinary text looks as much like random draws, whatever the encoding.

    Ordinary text makes a likelihood ratio of t against itself with a chance of 1 / t at most.
    """
    codes = _CODES[np.frombuffer(token.encode(), np.uint8)]
    likely = pairs[0, codes[0]] + pairs[codes[:-1], codes[1:]].sum()
    return len(_ENCODINGS) * math.exp(min(0.0, likely + len(token) * math.log(len(_alphabet(token) or _CHARACTERS))))


def random_tokens(text: str, pairs: np.ndarray) -> list[tuple[int, int]]:
    """Spans of tokens that look randomly generated, given the ``ordinary_pairs`` of the corpus."""
    tested = []
    for m in _TOKEN.finditer(text):
        # A token's weight is its length over the mean one; mean length times number of tokens is the text's length at most.
        weighted = ordinary(m[0], pairs) * len(text) / len(m[0])
        if weighted <= FALSE_DISCOVERY_RATE * len(text) / MIN_RANDOM_CHARS and uniformity(m[0]) >= UNIFORM_LEVEL:
            tested.append((weighted, *m.span()))
    tested.sort()
    last = max((i for i, (p, _, _) in enumerate(tested, 1) if p <= FALSE_DISCOVERY_RATE * i), default=0)
    return sorted((a, b) for _, a, b in tested[:last])


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Matches of the known formats as (start, kind's place in KINDS, end), in order."""
    found = []
    small = text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def scan(text: str, pairs: np.ndarray) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """(start, end, kind) of the known secrets, and of all: ``random`` ones that overlap no known one included."""
    known = [(a, b, KINDS[k]) for a, k, b in known_secrets(text)]
    extra = [(a, b, "random") for a, b in random_tokens(text, pairs) if all(b <= x or a >= y for x, y, _ in known)]
    return known, sorted(known + extra, key=lambda s: (s[0], (*KINDS, "random").index(s[2]))) if extra else known


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: counts of the known formats, ``base_sha256`` over their spans, and all ``spans``.

    A span reads kind:start:end in code points, end exclusive; spans are joined
    by commas in order of start. A null or empty text has none. What counts as
    ordinary is learned from all texts first.
    """
    pairs = ordinary_pairs(docs, text_column)

    def start():
        def listed(spans: list[tuple[int, int, str]]) -> str:
            return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)

        def work(texts: list[bytes]) -> list[list]:
            rows = []
            for text in texts:
                known, spans = scan(text.decode(), pairs)
                kinds = [kind for _, _, kind in known]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(listed(known).encode()).hexdigest(), listed(spans)))
            return list(zip(*rows, strict=True))

        return work

    fields = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs, fields, start, id_column, text_column)
