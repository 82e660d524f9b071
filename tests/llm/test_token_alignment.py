"""Token alignment against a plain walk over both token lists. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from landfall.llm import token_alignment as alignment


def plain(known, text):
    """Links and written groups of one text, found step by step."""
    (a,), (b,) = known.encode([text])
    size = lambda words, ids: [bytes(words.joined(ids[k:k + 1])) for k in range(len(ids))]
    bytes_a, bytes_b = size(known.bytes_a, np.array(a, int)), size(known.bytes_b, np.array(b, int))
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], [], []
    ends = lambda parts: [sum(map(len, parts[:k + 1])) for k in range(len(parts))]
    end_a, end_b = ends(bytes_a), ends(bytes_b)
    links = [(x, y) for x, p, q in zip(a, [0, *end_a], end_a) for y, r, s in zip(b, [0, *end_b], end_b) if max(p, r) < min(q, s)]
    common = sorted(set(end_a) & set(end_b))
    within = lambda ids, stops, lo, hi: ",".join(str(x) for x, e in zip(ids, stops) if lo < e <= hi)
    groups = [f"{within(a, end_a, lo, hi)}|{within(b, end_b, lo, hi)}" for lo, hi in zip([0, *common], common)]
    return a, b, groups, links


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "<|endoftext|> and </s>", "▁ is no space", "a\u0000b", "naïve café — 東京 😀", "x  y\n\n z\t", "é" * 300]
    texts += [" ".join(rng.choices(["the", "cat", "Unbelievable", "1234567", "l'été", "Straße,"], k=rng.randint(1, 60))) for _ in range(40)]
    texts += texts[-5:]
    files = alignment.read_tokenizers()
    known = alignment.Tokenizers(*files)
    walked = [plain(known, t or "") for t in texts]
    held = Counter(pair for *_, links in walked for pair in set(links))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    monkeypatch.setattr(alignment, "RUN_LINKS", 50)  # many runs, shares and batches
    monkeypatch.setattr(alignment, "CELL_PAIRS", 40)
    monkeypatch.setattr(alignment, "BATCH", 3)
    monkeypatch.setattr("landfall.llm.texts.slices.__defaults__", (200,))
    documents = spark.createDataFrame([(k, t, k, "mine") for k, t in enumerate(texts)], "doc_id long, text string, run int, n_a string")
    made = alignment.alignment(documents, *files, keep=["doc_id", "run", "n_a"])
    assert made.columns == ["doc_id", "run", *alignment.RESULTS]
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(texts)
    for k, (a, b, groups, links) in enumerate(walked):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want = (k, k, len(a), len(b), len(groups), len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), digest)
        assert tuple(rows[k]) == want, texts[k]


def test_empty_tables_and_columns(spark):
    files = alignment.read_tokenizers()
    assert alignment.alignment(spark.createDataFrame([], "doc_id long, text string"), *files, keep=["doc_id"]).count() == 0
    numbers, digests, pairs, _ = alignment.align(alignment.Tokenizers(*files), pa.array([None, ""], pa.string()))
    assert not numbers.any() and digests == ["", ""] and not len(pairs)
