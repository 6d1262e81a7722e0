"""Ranked search, source mixing and periodic runs against brute force, on made-up rows."""

import collections
import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwerk.llm import mixing, periodic_runs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranks(docs, items, limit=10):
    """Every document scored for every item."""
    counted = [(i, collections.Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = collections.Counter()
    for item, text in items:
        found = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(found)[:limit], 1):
            out[item, rank, None if missing else i, -score] += 1
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(5)
    text = lambda words, size: " ".join(f"w{int(words * draw.random() ** 3)}" for _ in range(size))
    docs = [(i, text(400, draw.randrange(1, 90))) for i in range(3000)]
    docs += [(7, docs[7][1]), (9000, docs[7][1]), (None, docs[7][1]), (9001, None), (9002, ""), (9003, "--"), (9004, "É É w1-W2 " * 3000)]
    items = [(i, text(400, 12)) for i in range(12)] + [(12, docs[7][1]), (12, docs[7][1]), (13, None), (14, "unheard"), (15, "É w1 w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("terms", F.lit(1))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(0))
    got = collections.Counter(tuple(r) for r in ranked_search.ranked_documents(table.repartition(3), asked).collect())
    assert got == ranks(docs, items)


def test_search_skips_blocks_without_losing_documents():
    """Many small blocks, so that bounds decide what is read."""
    draw = random.Random(6)
    texts = [" ".join(f"w{int(60 * draw.random() ** 2)}" for _ in range(draw.randrange(1, 60))) for _ in range(5000)]
    asked = [" ".join(f"w{draw.randrange(60)}" for _ in range(8)) for _ in range(20)]
    queries = ranked_search.Queries(asked)
    found = queries.postings(pa.array(texts, pa.large_string()))
    held, times = found.field("terms"), found.field("times")
    queries.weigh(len(texts), collections.Counter(held.flatten().to_pylist()))
    length = 25 + found.field("size").to_numpy()
    segment = ranked_search.Segment(queries, length, held.offsets.to_numpy(), held.flatten().to_numpy(), times.flatten().to_numpy())
    counts = [dict(zip(t, k, strict=True)) for t, k in zip(held.to_pylist(), times.to_pylist(), strict=True)]
    for numbers, repeats in queries.queries:
        weights = list(zip(numbers.tolist(), repeats.tolist(), queries.weights[numbers].tolist(), strict=True))
        scores = [sum(k * w * (10**9 * c.get(t, 0) // (1000 * c.get(t, 0) + 8 * int(m))) for t, k, w in weights) for c, m in zip(counts, length, strict=True)]
        want = sorted((-s, i) for i, s in enumerate(scores) if s > 0)[:10]
        docs, best = segment.search(numbers, repeats, 10, 1)
        assert sorted((-s, i) for i, s in zip(docs.tolist(), best.tolist(), strict=True)) == want


def test_a_mix_takes_each_sources_target(spark):
    draw = random.Random(7)
    sizes = {"a": 3000, "b": 40, "c": 900, "d": 5, None: 300}
    rows = [(i * 10 + k, s, "w " * draw.randrange(0, 60)) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(1, "a", "w w"), (1, "a", "w w"), (None, "b", "w"), (5, "b", None), (6, "d", "w " * 20_000), (7, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x")).withColumn("row", F.lit(1))
    got = mixing.mix_report(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)

    size = collections.Counter()
    for _, source, text in rows:
        size[source] += len(WORD.findall(text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, budget = {}, 1.5 * sum(size.values())
    while True:  # sources above twice their size stop there, the others share the rest
        left, free = budget - sum(target.values()), [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s: 2.0 * size[s] for s in free if share[s] > 2 * size[s]}
        target |= full or share
        if not full:
            break
    taken = collections.Counter()
    for r in got:
        taken[r.source_size, round(r.target, 3)] += r.taken
    assert taken.keys() == {(size[s], round(target[s], 3)) for s in order}
    assert all(abs(words - goal) <= 1 for (_, goal), words in taken.items())
    again = mixing.mix_report(docs.repartition(5)).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter(map(tuple, got))


def test_the_mixture_is_in_the_order_of_finish_times(spark):
    rows = [(i, "ab"[i % 2], "w " * (1 + i % 7)) for i in range(400)]
    got = mixing.mixture(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert [r.finish for r in got] == sorted(r.finish for r in got)
    first = got[: len(got) // 3]  # both sources take part from the start, by weight
    words = [sum(r.words for r in first if r.doc_id % 2 == k) for k in (0, 1)]
    assert 2 < words[0] / words[1] < 3.2


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(12, 2 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def odd_texts():
    draw = random.Random(8)
    for _ in range(1500):
        kinds, size = draw.choice([1, 2, 2, 3, 5, 50]), draw.choice([0, 1, 11, 12, 13, 20, 40, 80, 150])
        words = [str(draw.randrange(kinds)) for _ in range(size)]
        if words and draw.random() < 0.5:
            a, p = draw.randrange(size), draw.randrange(1, size + 1)
            words = [words[i if i < a else a + (i - a) % p] for i in range(size)]
        yield words
    short, long = ["a"], ["a", "b"]
    while len(long) < 500:
        short, long = long, long + short
    yield long  # a Fibonacci word: as many runs as can be
    yield (["a"] * 90 + ["b"]) * 4
    yield "A a".split() * 20


def test_runs_equal_comparing_all_distances():
    texts = list(odd_texts())
    rows, offsets = periodic_runs.find_runs(pa.array(["  ".join(w) for w in texts], pa.large_string()))
    for words, low, high in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert [tuple(r) for r in rows[low:high].tolist()] == brute_runs(words), " ".join(words)


def test_runs_are_reduced_to_their_first_period(spark):
    texts = ["x " + "a b c\n" * 9 + "y", None, "", " \t", "a " * 30_000, "à\x00 b" * 3, "x " + "a b c\n" * 9 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    got = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[0])[1:] == (1, 1, 27, 3, 9000, sha("1,27,3\n"), sha("x a b c y"))
    assert tuple(got[6])[1:] == tuple(got[0])[1:]
    assert tuple(got[4])[1:] == (1, 0, 30_000, 1, 30_000_000, sha("0,30000,1\n"), sha("a"))
    for i in (1, 2, 3):
        assert tuple(got[i])[1:] == (0, None, None, None, None, sha(""), sha(""))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.ranked_documents(docs, items).collect() == []
    assert [r.taken for r in mixing.mix_report(docs).collect()] == [0] * len(rows)
    assert len(periodic_runs.run_digests(docs).collect()) == len(rows)
