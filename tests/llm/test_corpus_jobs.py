"""The corpus jobs against brute-force versions of what they promise, over whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wagewise.llm import queries

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir) -> str:
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def documents(folder) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return [(i, t or "") for i, t in zip(table["doc_id"], table["text"], strict=True)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints(spark, folder, documents):
    rows = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    order = sorted(documents, reverse=True)
    assert len(rows) == len(order)
    by_text = defaultdict(set)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), sha(edited))
        by_text[text].add(rows[i]["fingerprint"])
        if text == following:
            assert rows[i]["near_next"] == 1.0
    assert all(len(x) == 1 for x in by_text.values())
    long = [r for r in rows.values() if r["n_chars"] > 1000]
    mean = sum(r["near_edited"] for r in long) / len(long)
    assert 0.45 < mean < 0.6 and sum(r["near_next"] for r in long) / len(long) < 0.1


def test_benchmark_leaks(spark, folder, documents):
    def words(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))

    table = pq.read_table(f"{folder}/benchmark.parquet").to_pydict()
    passages = defaultdict(set)
    for item, text in zip(table["item_id"], table["text"], strict=True):
        w = words(text or "")
        for k in range(max(1, len(w) - 9) if w else 0):
            passages[tuple(w[k : k + 10])].add(str(item))
    lengths = {len(p) for p in passages}
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).collect()}
    leaks = 0
    for i, text in documents:
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if found := passages.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        leaks += bool(hit)
        assert rows[i] == (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert leaks


def test_quality_scores(spark, folder):
    table = pq.read_table(f"{folder}/labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"], strict=True))
    rows = queries.quality_scores(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [r for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    right = sum(r["predicted"] == labels[r["doc_id"]] for r in held)
    assert right >= 0.93 * len(held) > 0


def test_secret_spans(spark, folder, documents):
    patterns = {
        "assign": (r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32),
    }
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, folder).collect()}
    extra = 0
    for i, text in documents:
        found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(p, text) if len(m[group]) >= least]
        spans = [s for _, _, s in sorted(found)]
        r = rows[i]
        assert r["base_sha256"] == sha(",".join(spans))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == j for _, k, _ in found) for j in range(3)]
        assert set(spans) <= set(r["spans"].split(","))
        extra += len(set(filter(None, r["spans"].split(","))) - set(spans))
    assert extra <= len(documents) // 100


def test_balanced_shards(spark, folder, documents):
    rows = queries.balanced_shards(spark, folder).collect()
    texts = dict(documents)
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all((r["size"], r["text_crc32"]) == (len(b := texts[r["doc_id"]].encode()) + 1, zlib.crc32(b)) for r in rows)
    slots, sizes, shards = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert set(slots) == set(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert sum(len(x) > 1 for x in shards.values()) <= 3  # only groups too large for a shard are split


def test_packed_sequences(spark, folder, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        rows[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in documents:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        total += len(ids)
        at = 0
        for k, r in enumerate(sorted(rows[i], key=lambda r: r["piece"])):
            part = array("I", ids[at : at + r["length"]])
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, zlib.crc32(part.tobytes()))
            assert r["length"] == 1024 or k == 0
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.03 * total / 1024 + 8


def test_repeated_lines(spark, folder, documents):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    holders = defaultdict(set)
    for i, text in documents:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_lines(spark, folder).collect()}
    for i, text in documents:
        lines = text.split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert rows[i] == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_near_duplicate_groups(spark, folder, documents):
    sets, holders, parent = {}, defaultdict(list), {i: i for i, _ in documents}
    for i, text in documents:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for s in sets[i]:
            holders[s].append(i)

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j, shared in Counter(j for s in own for j in holders[s] if j < i).items():
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert rows == {i: (len(own), root(i), root(i) == i) for i, own in sets.items()}


def test_language_model_scores(spark, folder, documents):
    def tokens(text: str) -> list[str]:
        return [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER)), ""]

    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in documents}
    counts = Counter(t for i, text in documents if not held[i] for t in tokens(text))
    n = sum(counts.values())
    rows = {r["doc_id"]: r for r in queries.language_model_scores(spark, folder).collect()}
    total = Counter()
    for i, text in documents:
        words, r = tokens(text), rows[i]
        base = sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in words)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[i], len(words), n)
        assert r["n_known"] == sum(t in counts for t in words)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0
        total["score", held[i]] += r["score"] / len(words)
        total["base", held[i]] += base / len(words)
    assert total["score", False] > total["base", False]


def test_personal_data_spans(spark, folder, documents):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(s: str) -> str:
        return re.sub("[^0-9]", "", s)

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    extra = 0
    for i, text in documents:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in formats.items()}
        base = [s for x in spans.values() for s in x]
        r = rows[i]
        assert [r[f"n_{k}"] for k in formats] == [len(x) for x in spans.values()]
        assert r["base_sha256"] == sha(",".join(base))
        found = [s for s in r["spans"].split(",") if s]
        assert found[: len(base)] == base
        extra += len(found) - len(base)
    assert extra <= len(documents) // 100
