"""The search for benchmark items against scoring every part, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerwerk.llm import contamination as c
from ledgerwerk.llm.flat import NON_WORDS, words


def prose(draw, size):
    return " ".join(f"w{int(400 * draw.random() ** 2)}" for _ in range(size))


def test_found_parts_equal_scoring_all_of_them():
    draw = random.Random(1)
    items = [prose(draw, draw.randrange(1, 90)) for _ in range(300)] + ["", None]
    index = c.ItemIndex(items)
    parts = [text.split()[a:b] for text in items if text for a, b in c._parts(len(text.split()))]
    df = Counter(w for part in parts for w in set(part))
    size, n = sum(map(len, parts)) / len(parts), len(parts)
    names = {int(words(pa.array([w], pa.large_string()), NON_WORDS).hashes[0]): w for w in df}
    index.weigh(np.array([df[names[int(t)]] for t in index.terms], float), n, size)

    def weights(part):
        own = {w: math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * k * 2.2 / (k + 1.2 * (0.25 + 0.75 * len(part) / size)) for w, k in Counter(part).items()}
        return {w: x / sum(own.values()) for w, x in own.items()}

    passages = [prose(draw, 30).split() + draw.choice(parts)[: draw.randrange(1, 33)] for _ in range(200)]
    number = {w: int(np.searchsorted(index.terms, h)) for h, w in names.items()}
    pairs = [(number[w], i) for i, passage in enumerate(passages) for w in passage if w in number]
    got = set(zip(*(x.tolist() for x in index.search(*np.array(pairs).T)), strict=True))
    scores = {(i, j): sum(x for w, x in own.items() if w in set(passage)) for j, own in enumerate(map(weights, parts)) for i, passage in enumerate(passages)}
    close = {k for k, x in scores.items() if abs(x - c.THRESHOLD) < 1e-6}
    want = {k for k, x in scores.items() if x >= c.THRESHOLD}
    assert len(want) > 50 and got - close == want - close


def test_what_is_found_does_not_depend_on_the_shares(spark, monkeypatch):
    draw = random.Random(2)
    items = [(i, prose(draw, 40)) for i in range(60)] + [(60, None)]
    docs = [(i, f"{prose(draw, 50)} {' '.join(items[i % 60][1].split()[: 40 - i % 9])} {prose(draw, 50)}") for i in range(120)]
    benchmark, table = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    found = lambda: sorted(map(tuple, c.contaminated(table, benchmark).collect()))
    whole = found()
    assert {(i, i % 60) for i in range(0, 120, 9)} <= {r[:2] for r in whole}
    monkeypatch.setattr(c, "INDEX_WORDS", 500)
    assert len(list(c.indexes(benchmark))) > 3
    assert found() == whole
    left = {r.doc_id for r in c.without_items(table, benchmark).collect()}
    assert left == {i for i, _ in docs} - {r[0] for r in whole}


@pytest.mark.parametrize("texts", [[], [None, "", "--"]])
def test_items_without_words_match_nothing(spark, texts):
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert c.contaminated(docs, benchmark).isEmpty() and c.without_items(docs, benchmark).count() == 2
