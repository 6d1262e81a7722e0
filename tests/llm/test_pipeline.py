"""The whole corpus preparation over made-up documents of which it is known what each is."""

import os
import random

import sentencepiece

import corpus_pipeline


def told(seed, size=80):
    draw = random.Random(seed)
    letters = lambda k: "".join("abcdefghijklmnop"[(k * f) % 97 % 16] for f in (1, 3, 5, 7, 11, 13))
    return " ".join(letters(draw.randrange(5000)) for _ in range(size))


def test_only_clean_documents_are_left_and_encoded(spark, tmp_path):
    insult = lambda i: f" grobiqzz{'abcdefgh'[i % 8]}"  # a made-up word
    clean = [(i, told(i)) for i in range(400)]
    toxic = [(1000 + i, told(1000 + i) + insult(i) * 8) for i in range(200)]
    copies = [(2000 + i, clean[i][1]) for i in range(20)]
    near = [(3000 + i, clean[50 + i][1] + " more") for i in range(20)]
    items = [(i, told(9000 + i, 30)) for i in range(5)]
    leaks = [(4000 + i, f"{told(4000 + i)} {text} {told(5000 + i)}") for i, text in items]
    odd = [(5000, None), (5001, ""), (5001, "")]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save([*clean, *toxic, *copies, *near, *leaks, *odd], "doc_id long, text string", "documents")
    save([(i, int(1000 <= i < 2000)) for i, _ in clean + toxic], "doc_id long, toxic int", "labels")
    save(items, "item_id long, text string", "benchmark")
    got = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    want = {i for i, _ in clean} - set(range(20)) | {2000 + i for i in range(20)} | {5001}
    assert len(want ^ set(got)) <= 4  # toxicity is judged by a learnt model
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = dict(clean + copies)
    assert all(ids == model.encode(texts.get(i, "")) for i, ids in got.items() if i in texts or i == 5001)
