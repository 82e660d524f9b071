"""Benchmark passages found in documents, against a plain search. All texts are made up for the tests."""

import random
import re

from landfall.llm import contamination

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items):
    words = [(m[0], m.start(), m.end()) for m in WORD.finditer(lower(text))]
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        for k in range(max(1, len(own) - 9) if own and name is not None else 0):
            window = own[k:k + 10]
            for at in range(len(words) - len(window) + 1):
                if [w[0] for w in words[at:at + len(window)]] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(name))
    first = [k for k in sorted(hit) if k - 1 not in hit]
    last = [k for k in sorted(hit) if k + 1 not in hit]
    return len(words), [(a, b, words[a][1], words[b][2]) for a, b in zip(first, last)], sorted(found)


def sample():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdé1", k=3))
    items = [(k, " ".join(word() for _ in range(rng.randint(11, 30)))) for k in range(30)]
    items += [(100, "Only, FOUR words; here"), (100, "é"), (101, None), (None, items[0][1]), (102, " ,. "), (103, items[1][1]), (1, items[1][1])]
    texts = [None, "", "?!", "é", "only four\nwords - here only four words here", " ".join(word() for _ in range(20_000)) + " " + items[2][1]]
    for k in range(40):
        words = items[k % 30][1].split()
        a = rng.randint(0, 8)
        part = rng.choice([", ", " ", "\n-"]).join(words[a:a + rng.randint(8, 14)])
        part = re.sub("[a-z]", lambda m: m[0].upper(), part)  # other letters count in their own case
        texts.append(f"Été «{word()}» {part}. {word()} {part}")
    return items, texts + texts[-3:]


def test_passages_equal_a_plain_search(spark):
    items, texts = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(k, t, "mine", 7) for k, t in enumerate(texts)], "doc_id long, text string, items string, kept int")
    for part_bytes in (contamination.PART_BYTES, 500):  # all in one automaton, then in several parts
        found = contamination.find_passages(documents, benchmark, keep=["doc_id", "items", "kept"], part_bytes=part_bytes)
        got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found.collect()}
        assert found.columns == ["doc_id", "kept", "n_words", "spans", "items"]
        for k, text in enumerate(texts):
            want = expected(text, items)
            assert got[k] == want, (part_bytes, text)
    assert sum(bool(x[1]) for x in got.values()) > 20


def test_without_benchmark_or_documents(spark):
    items, texts = sample()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(documents, none, keep=["doc_id"]).where("size(items) > 0").count() == 0
    assert contamination.find_passages(documents.limit(0), spark.createDataFrame(items, "item_id long, text string"), keep=["doc_id"]).count() == 0
