"""Every operator over the same odd rows: NULLs in all columns, repeated rows, ties, empty
and very long texts, columns whose names operators use themselves, and empty tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerwerk.llm import (
    chat, contamination, exact_dedup, language_model, mixing, near_join, periodic_runs, personal_data, pieces, ranked_search, secrets, token_counts,
    toxicity,
)

DOCS = "doc_id long, source string, text string"
CLASHING = ("place", "place_", "digest", "keep", "key", "size", "root", "score", "label", "toxic", "words", "spans", "item_id", "n", "h", "_metadata")


def told(seed, size):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(900)}" for _ in range(size))


LONG = told(1, 50_000)
ROWS = [(i, "ab"[i % 2], told(100 + i, 60)) for i in range(30)]
ROWS += [(3, "b", ROWS[3][2])] * 2 + [(40, None, ROWS[4][2]), (None, "a", ROWS[5][2]), (None, None, None), (41, "a", None), (42, "a", ""), (43, "a", " \n"), (44, "c", LONG), (45, "c", LONG)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ROWS[7][2]), (1, ROWS[7][2]), (2, None), (None, ROWS[8][2]), (3, "")], "item_id long, text string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(30)] + [(3, 1), (None, 1), (41, None)], "doc_id long, toxic int")


def tokenizer(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


PER_DOCUMENT = {
    "personal data": lambda docs, labels: personal_data.personal_data_report(docs),
    "toxicity": toxicity.toxicity_report,
    "exact copies": lambda docs, labels: exact_dedup.dedup_report(docs),
    "language model": lambda docs, labels: language_model.document_scores(docs),
    "secrets": lambda docs, labels: secrets.secret_report(docs),
    "near copies": lambda docs, labels: near_join.near_report(docs),
    "token counts": lambda docs, labels: token_counts.document_token_counts(docs, tokenizer("byte_bpe_50k.json")),
    "pieces": lambda docs, labels: pieces.piece_digests(docs, tokenizer("piece_bpe_32k.model")),
    "mix": lambda docs, labels: mixing.mix_report(docs),
    "periodic runs": lambda docs, labels: periodic_runs.run_digests(docs),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_each_row_gets_one_result_and_other_columns_change_none(docs, labels, name):
    # Scores are sums in an order that may differ.
    exact = lambda rows: sorted(str([round(x, 3) if isinstance(x, float) else x for x in r]) for r in rows)
    plain = PER_DOCUMENT[name](docs, labels).collect()
    assert sorted(str(r.doc_id) for r in plain) == sorted(str(r[0]) for r in ROWS)
    more = docs.withColumns({column: F.lit("other") for column in CLASHING})
    got = PER_DOCUMENT[name](more, labels).collect()
    if name == "language model":  # the order of training texts moves its scores
        plain, got = ([r[:-1] for r in rows] for rows in (plain, got))
    assert exact(got) == exact(plain)
    assert PER_DOCUMENT[name](docs.limit(0), labels.limit(0)).count() == 0


def test_filters_keep_all_columns_and_one_row_of_each_kind(docs, labels, items):
    more = docs.withColumns({column: F.lit("other") for column in CLASHING})
    kept = exact_dedup.without_copies(more)
    assert kept.columns == more.columns and kept.count() == len({r[2] or "" for r in ROWS})
    kept = near_join.without_near_copies(more)
    assert kept.columns == more.columns and kept.count() == len({(r[2] or "").strip() for r in ROWS})
    kept = contamination.without_items(more, items)
    assert kept.columns == more.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in ROWS if r[0] not in (7, 8))
    assert toxicity.without_toxic(more, labels).columns == more.columns
    assert contamination.without_items(more, items.limit(0)).count() == len(ROWS)


def test_searches_rank_repeated_rows_and_items(docs, items):
    more = docs.withColumns({column: F.lit(5) for column in CLASHING})
    got = ranked_search.ranked_documents(more, items).collect()
    best = lambda item: [r.doc_id for r in got if r.item_id == item and r.doc_id not in (44, 45)]
    assert best(1)[0] == 7 and best(None)[0] == 8 and not best(2) and not best(3)
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == ranked_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_conversations_without_ids_roles_or_texts(spark):
    # Made-up chat turns.
    turns = "conv_id long, turn long, role string, text string, transcript int"
    rows = [(1, 0, "user", "hi", 1), (1, 0, "user", "hi", 1), (1, None, None, None, 1), (None, 0, "assistant", "x" * 10**6, 1)]
    got = {r.conv_id: r for r in chat.transcript_digests(spark.createDataFrame(rows, turns)).collect()}
    assert got[1].n_turns == 3 and got[None].loss_chars == 10**6
    assert chat.transcript_digests(spark.createDataFrame([], turns)).count() == 0


def test_rows_made_from_one_stored_row_stay_apart(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (2, "y")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    made = spark.read.parquet(f"{tmp_path}/docs").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert exact_dedup.dedup_report(made).count() == 4
    assert exact_dedup.without_copies(made).count() == near_join.without_near_copies(made).count() == 2


def test_later_documents_are_compared_with_earlier_ones(spark, tmp_path):
    add = lambda *rows: {
        r.doc_id: (r.keep.doc_id, r.group_size) for r in exact_dedup.add_to_groups(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    }
    assert add((1, "x"), (2, "y")) == {1: (1, 1), 2: (2, 1)}
    assert add((3, "x"), (0, "y"), (5, None)) == {3: (3, 2), 0: (2, 2), 5: (5, 1)}
    assert add((4, "z"), (2, "x"), (6, "")) == {4: (4, 1), 2: (3, 3), 6: (6, 2)}
