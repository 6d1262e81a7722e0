"""The language model against plain counts, on made-up texts."""

import random

import numpy as np
import pyarrow as pa

from ledgerwerk.llm import gated_network, language_model


def texts(seed, size):
    """Each word tells the next, mostly; counts alone can't use that."""
    draw, out = random.Random(seed), []
    for _ in range(size):
        at, words = draw.randrange(40), []
        for _ in range(draw.randrange(20, 60)):
            words.append(f"w{at}")
            at = (at * 7 + 3) % 40 if draw.random() < 0.9 else draw.randrange(40)
        out.append(" ".join(words))
    return pa.array(out, pa.large_string())


def fitted(seen, passes=0):
    word, times = np.unique(language_model.tokens(seen)[0], return_counts=True)
    order = np.lexsort((word, -times))
    model = language_model.LanguageModel(word[order], times[order], int(times.sum()), len(word))
    for _ in range(passes):
        model.take(next(model.learn(iter([pa.record_batch([seen], ["text"])]))))
    return model


def test_the_network_beats_plain_counts_on_texts_it_has_not_seen(monkeypatch):
    monkeypatch.setattr(gated_network, "LANES", 16)
    seen, new = texts(1, 1500), texts(2, 200)
    fields = fitted(seen, passes=3).score(new)
    tokens, base, score = (fields.field(k).to_numpy().sum() for k in ("n_tokens", "base", "score"))
    assert score / tokens > base / tokens + 0.2
    untrained = fitted(seen).score(new).field("score").to_numpy().sum()
    assert abs(untrained - base) / tokens < 0.05  # without learning, it is a model of counts


def test_probabilities_of_all_words_add_up_to_one(monkeypatch):
    monkeypatch.setattr(language_model, "FEWEST", 10)
    model = fitted(texts(1, 300), passes=1)
    network, count = gated_network.Network(model.weights, 0), model.other + 1
    # One text for each possible second word, after the same first one.
    ids = np.stack((np.full(count, 3), np.arange(count)), 1).ravel()
    logs = network.run(ids, np.arange(0, 2 * count + 1, 2))[1::2]
    assert count < 40 and abs(np.exp(logs).sum() - 1) < 1e-4


def test_the_end_of_texts_is_known_beyond_the_shipped_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHIPPED", 20)
    rows = spark.createDataFrame([(None, " ".join(f"w{i} w{i}" for i in range(60)))], "doc_id long, text string")
    got = language_model.document_scores(rows).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (121, 121, 121)
    assert np.isclose(got.base_score, 120 * np.log10(3 / (121 + 61 + 1)) + np.log10(2 / (121 + 61 + 1)))
