"""The whole corpus pipeline on a small hand-made table."""

import random

import numpy as np

import corpus_pipeline


def test_every_stage_takes_odd_rows_and_keeps_good_text(spark, tmp_path):
    """Made-up documents with nulls, empty and repeated texts and ids, a made-up credential, and columns named like working ones."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an"]) for _ in range(rng.randint(1, 4)))
    good = [" ".join(word() for _ in range(80)) for _ in range(120)]
    texts = [*good, *good[:10], *(" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(40)), None, "", good[0] + " password=abcdefgh1"]
    rows = [(k, t, "en", "s" if k % 3 else None, len(t or ""), "kept") for k, t in enumerate(texts)] + [(5, texts[5], "en", "s", 1, "kept"), (None, None, None, None, None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
    labels = spark.createDataFrame([(k, int(k < 130), 0) for k in range(0, 170, 2)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()
        assert docs.columns[:6] == ["doc_id", "text", "lang", "source", "n_chars", "key"] and {r["key"] for r in seen[name]} == {"kept"}
    ids = {name: {r.doc_id for r in found} for name, found in seen.items()}
    assert set(range(120)) <= ids["quality"] and not ids["quality"] & set(range(130, 170))
    assert set(range(120)) <= ids["near_duplicates"] and not ids["near_duplicates"] & set(range(120, 130))
    assert ids["secrets"] == ids["near_duplicates"] and not any("abcdefgh1" in (r.text or "") for r in seen["secrets"])
    assert all(len(np.frombuffer(r.token_ids, "<u4")) > 0 for r in seen["encoding"] if r.text)
    empty = spark.createDataFrame([], spark.read.parquet(str(tmp_path / "documents.parquet")).schema)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
    assert empty.count() == 0
