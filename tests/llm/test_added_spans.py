"""What the learnt models add to the patterns, on made-up texts. All names, numbers and
secrets are invented."""

import random

import numpy as np
import pyarrow as pa

from ledgerwerk.llm import personal_data, secrets, toxicity


def people(seed, size):
    draw = random.Random(seed)
    for i in range(size):
        phone = "+" + "".join(draw.choice("123456789") for _ in range(11))
        yield f"Note {i % 90}: write to p{draw.randrange(10**6)}@mail{i % 7}.example or call {phone} by {draw.randrange(2000, 2030)}."


def test_the_field_finds_loosely_written_data_and_nothing_without_its_weights():
    field = personal_data.fit(list(people(1, 150)))
    text = "Reach me at someone77[at]mail3.example today, room 12."
    want = [(0, text.index("someone"), text.index(" today"))]
    assert field.added([text, "Room 12, year 2019.", ""], [[], [], []]) == [want, [], []]
    assert personal_data.Field().added([text], [[]]) == [[]]


def test_evidence_reaches_all_repeats_of_a_word():
    graph = personal_data.Graph([" x ".join(["ab12"] * 41), "ab12"])
    field = personal_data.Field()
    field.pairs[1] = 3 * np.eye(5)  # repeats agree; nothing else is known
    belief, _ = field.beliefs(graph)
    assert np.allclose(belief[: len(graph.spans)], 0.2)
    graph.features[1:, 0], field.unary[0, 2] = 0, 6  # one of them tells its label
    belief, _ = field.beliefs(graph)
    assert (belief[:41].argmax(axis=1) == 2).all() and belief[40, 2] > 0.6
    assert np.isclose(belief[41, 2], 0.2)  # another text's word isn't linked


def test_scores_mean_the_same_for_any_share_of_toxic_examples():
    draw = random.Random(3)
    made_up = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(6))
    plain, bad = [made_up() for _ in range(300)], [made_up() for _ in range(12)]
    text = lambda toxic: " ".join(draw.choice(bad if toxic and draw.random() < 0.15 else plain) for _ in range(40))
    few, new = [text(True) for _ in range(100)], pa.array([text(i % 2 == 0) for i in range(200)], pa.large_string())
    told = []
    for ordinary in (100, 2000):
        texts = few + [text(False) for _ in range(ordinary)]
        model = toxicity.ToxicityModel(texts, np.arange(len(texts)) < len(few))
        told.append(model.scores(new) >= 0.5)
        assert (told[-1] == (np.arange(200) % 2 == 0)).mean() > 0.9
    assert (told[0] == told[1]).mean() > 0.95


def test_only_the_models_find_random_strings_without_a_pattern(spark, monkeypatch):
    draw = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = lambda: "".join(draw.choice(letters) for _ in range(32))
    names = (
        "customer balance account report number opening transfer history quick brown jumps over lazy dog value index query "
        "exchange window budget kernel vector matrix object thread socket project journal backup zone fixed width height young "
        "process public private switch make queue filter cache profile region format signal option review market weekly"
    ).split()
    ordinary = lambda: "_".join(draw.choice(names) for _ in range(4))
    rows = [(i, f"{ordinary()} = {ordinary()} token={made_up()}") for i in range(200)]
    rows += [(1000 + i, f"see {made_up() if i % 2 else ordinary()} there") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    added = {r.doc_id: [(s.start, s.end) for s in r.added] for r in secrets.secret_spans(docs).collect()}
    found = [added[1000 + i] == [(4, 36)] for i in range(60)]
    assert any(found[1::2]) and not any(found[::2])
    monkeypatch.setattr(secrets, "fit_ratios", lambda docs: [0.0] * len(secrets._CLASSES) ** 2)
    assert not any(r.added for r in secrets.secret_spans(docs).collect())


def test_texts_with_very_many_secrets_list_them_all(spark):
    text = " ".join(f"token=made{i:06d}" for i in range(3 * secrets.LISTED + 1))  # made-up secrets
    base = secrets.secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base
    assert [(s.start, s.end) for s in base] == [(17 * i, 17 * i + 16) for i in range(3 * secrets.LISTED + 1)]
