"""Many copies of one text that are just too different to be linked. All texts are made up for the test."""

import random

import pyarrow as pa

from landfall.llm import components
from landfall.llm import near_duplicates as near


def expected(texts):
    """The smallest id that each text reaches, found by comparing all pairs."""
    sets = {}
    for k, text in texts:
        words = text.split()
        sets[k] = {tuple(words[i:i + near.RUN]) for i in range(len(words) - near.RUN + 1)}
    component = {k: k for k, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= near.SIMILAR * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if c == old else c for k, c in component.items()}
    return component


def test_copies_just_below_the_limit(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    original, texts = [word() for _ in range(900)], []
    for k in range(200):
        words = list(original)
        for at in rng.sample(range(0, 900, 4), 15 if k % 10 else 12):  # each change costs four shingles
            words[at] = word()
        texts.append((k, " ".join(words)))
    want = expected(texts)
    assert 20 < len(set(want.values())) < 200  # some are linked, most aren't
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 60_000)  # several blocks

    verified, pairs = near.verified, []
    monkeypatch.setattr(near, "verified", lambda p, sets: pairs.append(p) or verified(p, sets))
    rows = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert sum(p.count() for p in pairs) <= 4 * len(texts)  # of 19,900 pairs


def test_links_of_a_dense_group_are_contracted():
    pairs = [(a, b) for a in range(10, 50) for b in range(a + 1, 50)] + [(70, 60), (80, 80), (60, 90)]
    batches = [pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in some]) for some in (pairs[::2], pairs[1::2])]
    links = {(r["a"], r["b"]) for batch in components.contracted(iter(batches)) for r in batch.to_pylist()}
    smallest = {**{k: 10 for k in range(10, 50)}, 60: 60, 70: 60, 90: 60, 80: 80}
    assert links == {*smallest.items(), *((b, a) for a, b in smallest.items())}
