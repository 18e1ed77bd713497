"""All stages on made-up documents, which include nulls, copies and a secret. Further
columns have names that need quoting or that stages use themselves."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from stayframe.llm import secret_scan


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = [" ".join(f"word{k}" for k in rng.integers(0, 10**6, 120)) for _ in range(40)]
    secret = good[0] + " password = Xk39vQ81mZpL02"
    texts = [*good[1:], secret, good[5], good[5], None, "", "too short"]
    docs = spark.createDataFrame([(i, t, i, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a.b` int, rank int, `row` string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(40))
    for doc in range(40):
        own = [r for r in pieces if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "a.b", "rank", "row"]
    kept = {r[0]: r[1] for r in docs.select("doc_id", "text").collect()}
    assert kept[39] == secret_scan.masked(secret) and "Xk39vQ81mZpL02" not in kept[39]
