"""Corpus operators against brute force, exact round trips and the tokenizers' libraries,
on small made-up rows: NULLs, empty and long texts, repeated rows, clashing columns."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerwerk.llm import chat, contamination, exact_dedup, language_model, near_join, personal_data, pieces, secrets, token_counts, toxicity

DOCS = "doc_id long, text string"
ODD = [
    "a  b", " a", "a ", "\ta\n\nb", "ＡＢ ﬁ é 🙂", "<s> </s> <|endoftext|> x", "▁x", "\x00a\x1cb\x85", "1234567890" * 90, "ab" * 900, None, "", " ", "'ll we're  ²½ ٣ ",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, size, words=300):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(size))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*enumerate(ODD), (None, "a b"), (3, ODD[3])], DOCS).withColumn("n_tokens", F.lit(1))


def test_pieces_equal_the_library(odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = [(text or "", model.encode(text or "")) for text in [*ODD, "a b", ODD[3]]]
    want = sorted((len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids))) for _, ids in coded)
    assert sorted(tuple(r)[1:] for r in pieces.piece_digests(odd, path).collect()) == want


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    want = sorted(len(model.encode(t or "", add_special_tokens=False).ids) for t in [*ODD, "a b", ODD[3]])
    assert sorted(r.n_tokens for r in token_counts.document_token_counts(odd, path).collect()) == want


def test_one_row_stays_of_equal_texts(spark):
    rows = [(1, "x"), (5, "x"), (5, "x"), (None, "x"), (2, None), (3, ""), (4, "X")]
    got = exact_dedup.dedup_report(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in got) == [(0, 5, 4), (1, 5, 4), (2, 3, 2), (3, 3, 2), (4, 4, 1), (5, 5, 4), (5, 5, 4)]
    assert sorted(r.doc_id for r in got if r.kept) == [3, 4, 5]


def test_equal_digests_of_different_texts_are_told_apart(spark):
    rows = spark.createDataFrame([(i, f"text {i % 7}") for i in range(40)], DOCS)
    got = exact_dedup.exact_groups(rows, lambda text: F.substring(text, 1, 4), files_per_batch=1).collect()
    assert {(r.doc_id, r.keep.doc_id) for r in got} == {(i, max(j for j in range(40) if j % 7 == i % 7)) for i in range(40)}


def test_near_copies_equal_brute_force(spark):
    rows = [(i, prose(i, 120, 5000)) for i in range(40)]
    for i in range(40):  # near copies, some close to the threshold
        words = rows[i][1].split()
        for k in range(i % 4):
            words[10 + 30 * k] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, rows[0][1] + f" end{i}") for i in range(60)] + [(300, None), (301, ""), (302, "a b"), (303, "a b")]
    sets = {i: frozenset(tuple((t or "").split()[k : k + 5]) for k in range(max(len((t or "").split()) - 4, 1))) for i, t in rows}
    got = {r.doc_id: r.class_id for r in near_join.near_report(spark.createDataFrame(rows, DOCS)).collect()}
    linked = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(got) == len(rows)
    assert sum(got[a] == got[b] for a, b in linked) >= 0.99 * len(linked)
    root = {i: i for i in sets}
    for a, b in sorted(linked):  # links go to the smaller id first
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    assert all(root[i] == root[c] for i, c in got.items())


def test_large_groups_of_different_near_copies_stay_whole(spark):
    draw, rows = random.Random(5), []
    for group in range(40):
        words = prose(7000 + group, 200, 5000).split()
        for k in range(100):
            changed = list(words)
            for at in draw.sample(range(200), 2):
                changed[at] = f"new{k}"
            rows.append((1000 * group + k, " ".join(changed)))
    got = near_join.near_report(spark.createDataFrame(rows, DOCS)).collect()
    apart = {r.doc_id // 1000 for r in got if r.class_id != r.doc_id // 1000 * 1000}
    assert len(got) == len(rows) and len(apart) <= 1


@pytest.mark.parametrize("large", [4096, 50])
def test_all_links_among_documents_with_a_shared_passage_are_counted(spark, monkeypatch, large):
    monkeypatch.setattr(near_join, "LARGE", large)
    monkeypatch.setattr(near_join, "BLOCK", 64)
    passage, rows = prose(1, 160, 5000), []
    for i in range(300):
        own = prose(8000 + i // 2, 44, 5000).split()
        rows.append((i, " ".join([passage, *own[: 22 + i % 2 * 3], *prose(9000 + i, 15, 5000).split()])))
    rows += [(1000 + i, f"{prose(3, 200, 5000)} end{i}") for i in range(200)]
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    want = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            want[a] += a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    got = {r.doc_id: r.n_links for r in near_join.near_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert 200 < sum(want[i] for i in range(300)) < 3000
    assert sum(got[i] != want[i] for i in want) <= 4


def test_benchmark_items_are_found_and_clean_documents_stay(spark):
    items = [(i, prose(1000 + i, 20 + 5 * i, 4000)) for i in range(12)] + [(50, None), (51, "")]
    docs = [(i, prose(i, 200, 4000)) for i in range(30)]
    docs += [(100 + i, f"{prose(i, 77)} {text} {prose(i + 1, 55)}") for i, text in items[:12]] + [(200, None), (201, "")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.contaminated(docs, items).collect()) == [(100 + i, i) for i in range(12)]
    assert contamination.without_items(docs, items).count() == 32


def test_transcripts_read_back(spark):
    texts = ["plain", "</turn>\n<turn user>\nno", "~1 < ~0", None, r"\### Assistant: </turn> ok"]  # made-up chat turns
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(texts)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = got.select(chat.parse_turns(F.col("transcript")).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [(r[2], r[3] or "") for r in rows]


def test_secret_patterns_equal_python(spark):
    # Made-up credentials.
    texts = ['token:"secret:abcdefgh é🙂 PassWord = "abcdefghi" AKIA0123456789AB', "token=secret=abcdefgh api_key='x' apikey:12345678", "0a" * 30 + " AKIA12", None, ""]
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secrets.secret_spans(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        assert got[i] == want + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]


def test_models_learn_from_rare_examples(spark, monkeypatch):
    # Made-up credentials and addresses, in 20 of 2,000 documents.
    draw = random.Random(3)
    hexed = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, prose(i, 20) + (f" {hexed()} ann{i}@example.org" if i % 100 == 7 else "")) for i in range(2000)]
    docs, seen = spark.createDataFrame(rows, DOCS), []
    assert any(secrets.fit_ratios(docs, sample=5))
    monkeypatch.setattr(personal_data, "SAMPLE", 5)
    monkeypatch.setattr(personal_data, "fit", lambda texts: seen.extend(texts) or personal_data.Field())
    personal_data.personal_data(docs)
    assert sum("@" in t for t in seen) >= 5 and len(seen) <= 10


def test_personal_data_patterns_equal_plain_searches():
    draw = random.Random(1)
    parts = ["1", "2", "55", ".", "@", "a", "-", " ", "+", "(", "x.y", "1.2.3.4", "+1 ", "4111 1111 1111 1111", "é"]  # made-up numbers
    digits = lambda text: re.sub("[^0-9]", "", text)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 25)))
        want = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        cards = [m for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19]
        want += [(2, *m.span()) for m in cards if personal_data._luhn(digits(m[0]))]
        want += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert personal_data.pattern_spans(text) == want


def test_toxic_words_are_learnt_in_unseen_forms(spark):
    bad = lambda i: f" grobian{'abcdefgh'[i % 8]}{'xyz'[i % 3]}"  # a made-up insult with many endings
    docs = [(i, prose(i, 60) + bad(i) * 3 * (i % 3 == 0)) for i in range(600)] + [(-1, None), (-2, "")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = [r for r in toxicity.toxicity_report(spark.createDataFrame(docs, DOCS), labels).collect()]
    tested = [r for r in got if r.held_out and r.doc_id >= 0]
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in tested) >= 0.95 * len(tested)


def test_base_scores_equal_plain_counts(spark, monkeypatch):
    import math
    import zlib
    from collections import Counter

    monkeypatch.setattr(language_model, "SHIPPED", 50)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in prose(i, 80, 60).split())) for i in range(300)] + [(900, None), (901, "NEW  word")]
    out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    seen = Counter(w for i, ws in tokens.items() if not out(i) for w in ws)
    total = sum(seen.values())
    got = language_model.document_scores(spark.createDataFrame(rows, DOCS)).collect()
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in seen for w in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens[r.doc_id]))
    assert len(got) == len(rows)


def test_the_network_learns_from_every_training_text(spark, monkeypatch):
    read, take = [], language_model.LanguageModel.take
    monkeypatch.setattr(language_model.LanguageModel, "take", lambda self, sums: read.append(sums["read"][0].as_py()) or take(self, sums))
    rows = spark.createDataFrame([(i, f"a b{i % 5}") for i in range(5000)], DOCS)
    model = language_model.fit(rows, language_model.word_counts(rows))
    assert sum(read) == model.total == 15000


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    for frame in (
        exact_dedup.dedup_report(docs), near_join.near_report(docs), contamination.contaminated(docs, items), secrets.secret_report(docs),
        personal_data.personal_data_report(docs), toxicity.toxicity_report(docs, labels), language_model.document_scores(docs),
    ):
        assert frame.count() == 0
