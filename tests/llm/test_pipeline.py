"""The whole corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

# Made-up words and a made-up key that opens nothing.
SECRET = "zQ8rT2mX9vL4kB7nW3pY6sD1fG5hJ0c"


def sentence(seed: int, words: int = 120) -> str:
    rng = np.random.default_rng(seed)
    letters = np.array(list("aeinorst"))
    text = ["".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(words)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(text))


def test_stages_take_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [(i, sentence(i)) for i in range(1, 41)]
    copied = sentence(3).split()
    copied[60] = "changed"
    item = sentence(500, 30)
    docs = [*clean, (101, sentence(1)), (102, " ".join(copied)), (103, f"{sentence(60)} {item}"),
            (104, "# | # $ bad bad"), (105, None), (106, f"{sentence(61)} token = {SECRET} {sentence(62)}")]
    tables = {
        "documents": (docs, "doc_id long, text string"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
        "labels": ([(i, int(i <= 40), 0) for i, _ in docs], "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "documents":
            df = df.selectExpr("*", "'en' as lang", "'web' as source", "length(text) as n_chars")
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == before.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(1, 41)) | {106} == set(texts)
    assert SECRET not in texts[106] and texts[1] == clean[0][1]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(texts)
