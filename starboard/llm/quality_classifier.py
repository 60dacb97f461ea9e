"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document is labelled.  Every
passage of the whole text is encoded; gated attention weighs the passages, and
the weighted representation gives the score.  The network is small and trained
on a bounded sample of labelled documents; scoring runs in the tasks that read
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table

PASSAGE_CHARS = 1000
FEATURES = 257
HIDDEN = 16
#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 4000

Model = dict[str, np.ndarray]


def encode_passages(text: str) -> np.ndarray:
    """What each passage looks like: its byte profile and how much its words vary.

    The profile holds the square roots of the shares of the 256 byte values; one
    more number is the share of distinct words.  An empty text is one passage of
    zeros.
    """
    count = max(1, round(len(text) / PASSAGE_CHARS))
    size = -(-len(text) // count)
    encoded = np.zeros((count, FEATURES), np.float32)
    for row, start in zip(encoded, range(0, len(text), max(size, 1))):
        passage = text[start : start + size]
        data = np.frombuffer(passage.encode("utf-8", "replace"), np.uint8)
        words = passage.split()
        row[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
        row[256] = len(set(words)) / max(len(words), 1)
    return encoded


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Model, passages: np.ndarray, starts: np.ndarray) -> tuple:
    """Score of each bag; ``starts`` are the first passages of the bags."""
    sizes = np.diff(starts, append=len(passages))
    hidden = np.tanh(passages @ model["encode"] + model["encode_bias"])
    content, gate = np.tanh(hidden @ model["content"]), _sigmoid(hidden @ model["gate"])
    weight = np.exp(np.clip(content * gate @ model["attend"], -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    bags = np.add.reduceat(weight[:, None] * hidden, starts)
    scores = _sigmoid(bags @ model["score"] + model["score_bias"])
    return scores, bags, hidden, content, gate, weight, sizes


def _gradients(model: Model, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Model:
    """Gradients of the mean log loss."""
    scores, bags, hidden, content, gate, weight, sizes = _forward(model, passages, starts)
    error = (scores - labels) / len(labels)
    to_bag = np.repeat(error[:, None] * model["score"], sizes, axis=0)
    gain = (to_bag * (hidden - np.repeat(bags, sizes, axis=0))).sum(axis=1) * weight
    to_content = gain[:, None] * model["attend"] * gate * (1 - content**2)
    to_gate = gain[:, None] * model["attend"] * content * gate * (1 - gate)
    to_hidden = weight[:, None] * to_bag + to_content @ model["content"].T + to_gate @ model["gate"].T
    to_input = to_hidden * (1 - hidden**2)
    return {
        "encode": passages.T @ to_input, "encode_bias": to_input.sum(axis=0),
        "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
        "attend": (content * gate).T @ gain, "score": bags.T @ error, "score_bias": error.sum(),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, seed: int = 3) -> Model:
    """Train on bags of encoded passages with labels 0 and 1."""
    random = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    model = {
        "encode": 4 * start(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN, np.float32),
        "content": start(HIDDEN, HIDDEN), "gate": start(HIDDEN, HIDDEN),
        "attend": start(HIDDEN), "score": start(HIDDEN), "score_bias": np.float32(0),
    }
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(bags), min(256, len(bags)))
        some = [bags[k] for k in chosen]
        starts = np.cumsum([0, *map(len, some[:-1])])
        grown = _gradients(model, np.concatenate(some).astype(np.float32), starts, labels[chosen])
        for name, g in grown.items():
            g = g + 1e-4 * model[name]
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.999 * second[name] + 0.001 * g**2
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            model[name] = (model[name] - rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fit the model on at most ``max_documents`` labelled documents, in the order of a hash.

    ``labels`` holds ``doc_id`` and ``quality``; rows with other values than 0
    and 1 are ignored.  None if no document has a label.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality").limit(max_documents)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(text or "") for text in batch.column("text").to_pylist()]
            packed = pa.array([bag.astype(np.float16).tobytes() for bag in bags], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), packed], ["quality", "bag"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select(F.col("quality").cast("int"), "text")
        .mapInArrow(encode, "quality int, bag binary").collect()
    )
    if not rows:
        return None
    bags = [np.frombuffer(row.bag, np.float16).reshape(-1, FEATURES) for row in rows]
    return fit(bags, np.array([row.quality for row in rows], np.float32))


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) for each whole text.

    A null text counts as empty.  Without a model every score is 0.5.  An own
    column ``quality_score`` of ``docs`` is replaced.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _score(model, text or "")).astype("float64")

    return docs.withColumn("quality_score", score(F.col("text")))


def _score(model: Model, text: str) -> float:
    return float(_forward(model, encode_passages(text), np.array([0]))[0][0])


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by their id, never used in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _trained(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model | None:
    labels = read_table(spark, data_dir, "labels")
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the classifier scores below one half."""
    scored = score_documents(docs, _trained(spark, docs, data_dir))
    return scored.where(F.col("quality_score") >= 0.5).select(docs.columns)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, _trained(spark, docs, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
