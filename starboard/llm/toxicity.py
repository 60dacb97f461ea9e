"""Toxic documents by non-negative positive-unlabelled learning.

Some toxic documents are confirmed; nobody vouches for the others.  The classifier
learns from the confirmed ones and from unlabelled text, in which the share of toxic
documents (the class prior) is known.  The loss of taking all unlabelled text for
clean, less the part that its toxic documents cause, estimates the loss on clean
text.  That estimate can't be negative: a fit that drives it below zero has begun
to learn single documents by heart, and the next step leads back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table
from starboard.llm.word_hashes import stem_hashes

#: Places for hashed words and beginnings of words.
WIDTH = 1 << 16
#: Inflected and compound words share their first bytes, so these count as words of their own.
STEMS = (4, 6, 8, 64)
#: Places that set confirmed documents apart most; the classifier weighs only these.
MARKS = 1000
#: Labelled documents that the classifier is fitted on at most.
TRAINING_DOCUMENTS = 5000

#: Weight of each place and, last, of the constant.
Model = np.ndarray


def count_stems(text: str) -> np.ndarray:
    """Places of a text's hashed words and beginnings, and how often each occurs, as two rows."""
    counts = np.bincount((stem_hashes(text, STEMS) >> np.uint64(48)).astype(np.int64))
    places = np.flatnonzero(counts)
    return np.vstack([places, np.minimum(counts[places], WIDTH - 1)]).astype(np.uint16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _marks(texts: list[np.ndarray], confirmed: np.ndarray) -> np.ndarray:
    """Which places occur in confirmed texts far more or less often than in all, by log-likelihood."""

    def share(some: list[np.ndarray]) -> np.ndarray:
        held = np.bincount(np.concatenate([places for places, _ in some]), minlength=WIDTH)
        return np.clip(held / len(some), 1e-9, 1 - 1e-9)

    among = share([text for text, own in zip(texts, confirmed) if own])
    overall = share(texts)
    gain = among * np.log(among / overall) + (1 - among) * np.log((1 - among) / (1 - overall))
    return gain >= np.partition(gain, -MARKS)[-MARKS]


def fit(
    texts: list[np.ndarray], confirmed: np.ndarray, prior: float, steps: int = 600, decay: float = 1e-3
) -> Model:
    """Train on counted texts.

    Args:
        texts: see ``count_stems``.  All of them count as unlabelled text.
        confirmed: which of them are known to be toxic; at least one.
        prior: share of toxic documents in unlabelled text.
        steps: steps of gradient descent.
        decay: how strongly large weights are held back.
    """
    marks = _marks(texts, confirmed)
    texts = [text[:, marks[text[0]]] for text in texts]
    places, counts = np.concatenate(texts, axis=1).astype(np.int64)
    rows, values = np.repeat(np.arange(len(texts)), [text.shape[1] for text in texts]), np.log1p(counts)
    toxic, everyone = confirmed / confirmed.sum(), np.full(len(texts), 1 / len(texts))
    weights, first, second = np.zeros((3, WIDTH + 1))
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * weights[places], len(texts)) + weights[-1]
        # Logistic losses, of taking a text for clean and of taking it for toxic.
        clean_risk = (everyone - prior * toxic) @ np.logaddexp(0, z)
        p = _sigmoid(z)
        of_clean = (everyone - prior * toxic) * p
        slope = of_clean + prior * toxic * (p - 1) if clean_risk >= 0 else -of_clean
        g = np.append(np.bincount(places, values * slope[rows], WIDTH), slope.sum())
        g[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g**2
        rate = 0.05 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights = weights - rate * first / (np.sqrt(second) + 1e-8)
    return weights.astype(np.float32)


def score_text(model: Model, text: str) -> float:
    """Estimated probability that a text is toxic."""
    places, counts = count_stems(text)
    return float(_sigmoid(model[places] @ np.log1p(counts) + model[-1]))


def train(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, max_documents: int = TRAINING_DOCUMENTS
) -> Model | None:
    """Fit the classifier on at most ``max_documents`` labelled documents, in the order of a hash.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic``: 1 for confirmed documents, 0 for those
            looked at; other values are ignored.  Documents with 0 only serve as
            unlabelled text.
        prior: share of toxic documents; by default that among the labels used.

    Returns:
        None if no document is confirmed.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_documents)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A counted text has at most WIDTH places, however long it is.
            counted = [count_stems(text or "").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(counted, pa.binary())], ["toxic", "counted"]
            )

    rows = (
        docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
        .select(F.col("toxic").cast("int"), "text").mapInArrow(count, "toxic int, counted binary").collect()
    )
    confirmed = np.array([row.toxic == 1 for row in rows], bool)
    if not confirmed.any():
        return None
    texts = [np.frombuffer(row.counted, np.uint16).reshape(2, -1) for row in rows]
    return fit(texts, confirmed, confirmed.mean() if prior is None else prior)


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1, higher is worse) for each row and whole text of ``docs``.

    A null text counts as empty; repeated rows are scored each time; other columns
    are ignored.  Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("toxicity"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: score_text(model, text or "")).astype("float64")

    return docs.select("doc_id", score(F.col("text").cast("string")).alias("toxicity"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id, never used in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_documents(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
