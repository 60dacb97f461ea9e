"""The toxicity classifier on held-out rows.  All words are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starboard.llm import toxicity

INSULTS = ("blorgo", "blorgish", "snarkle", "snarklen")


def text(k: int) -> str:
    draw = random.Random(k)
    words = ["".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 7))) for _ in range(20 + k % 150)]
    if k % 8 == 0:
        words[3:3] = draw.choices(INSULTS, k=3)
    return " ".join(words)


def test_learns_from_confirmed_and_unlabelled_text(spark):
    docs = spark.createDataFrame([(k, text(k), 9) for k in range(1500)], "doc_id long, text string, toxicity int")
    # Half of the toxic documents are not confirmed: they look like clean ones to the fit.
    labels = spark.createDataFrame([(k, int(k % 16 == 0)) for k in range(1500)], "doc_id long, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(docs, labels.where(~held), prior=1 / 8)
    scored = toxicity.score_documents(docs.where(held), model).collect()
    found = np.array([r.toxicity >= 0.5 for r in scored])
    toxic = np.array([r.doc_id % 8 == 0 for r in scored])
    assert found[toxic].mean() > 0.9 and found[~toxic].mean() < 0.02


def test_odd_rows_have_scores(spark):
    rows = [(1, None), (2, ""), (3, "!?\n"), (4, "word " * 200_000), (5, "x"), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, None), (77, 1)], "doc_id long, toxic int")
    for model in (toxicity.train(docs, labels), None):
        scored = toxicity.score_documents(docs, model).collect()
        assert len(scored) == 6 and all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.train(docs, labels.where("toxic = 0")) is None
    assert toxicity.score_documents(docs.limit(0), None).count() == 0
