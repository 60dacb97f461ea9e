"""Hard negatives for contrastive training, scored exactly with packed products.

An anchor's positives are the closest vectors of its own label.  Its hard negatives
have another label and score nearly as high as a positive, but not so high that they
are likely unlabelled positives.

Components are whole numbers.  Those of several candidates, shifted to be positive,
share one wide integer, each in a field that no sum of products can overflow.  One
multiplication by an anchor's component then serves all of them, and the sums over
all dimensions hold one exact score in each field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import store

#: Anchors and candidates that are scored together.
ANCHORS, CANDIDATES = 512, 8192
#: Whole numbers up to two to this power are exact in a double, whose products are the fastest.
_DOUBLE_BITS = 53
#: Stands for no score; below every real one.
_NONE = np.iinfo(np.int64).min
_FOUND = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, cut to 63 bits and a sign."""
    shift = int(max(abs(anchors).max(initial=0), abs(candidates).max(initial=0)))
    n, dims = candidates.shape
    bits = max(1, (dims * (2 * shift) ** 2).bit_length())
    # Numbers that exceed a double are computed with Python's own wide integers.
    kind, fields = (np.float64, _DOUBLE_BITS // bits) if bits <= _DOUBLE_BITS else (object, 8)
    m = -(-n // fields)
    shifted = np.zeros((fields * m, dims), kind)
    shifted[:n] = candidates.astype(kind) + shift
    wide = sum(shifted[k * m : (k + 1) * m] * 2 ** (k * bits) for k in range(fields))
    positive = anchors.astype(kind) + shift
    product = positive @ wide.T
    if kind is np.float64:
        product = product.astype(np.int64)
    found = np.hstack([(product >> (k * bits)) & (2**bits - 1) for k in range(fields)])[:, :n]
    # Take the shift back out of both factors.
    of_anchors, of_candidates = positive.sum(axis=1), shifted[:n].sum(axis=1)
    if kind is object:
        exact = found - shift * of_anchors[:, None] - shift * of_candidates + dims * shift**2
        return np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)
    of_both = shift * (of_anchors[:, None] + of_candidates).astype(np.int64)
    return found - of_both + dims * shift**2


def best_allowed(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest allowed scores of each row; ties go to the first columns."""
    left = np.where(allowed, scores, _NONE)
    rows, places = np.arange(len(left)), []
    for _ in range(min(k, left.shape[1])):
        # Of equal scores argmax takes the first.
        column = left.argmax(axis=1)
        found = left[rows, column] > _NONE
        places.append((rows[found], column[found]))
        left[rows, column] = _NONE
    found = np.hstack(places) if places else np.empty((2, 0), np.int64)
    return found[0], found[1]


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Up to ``size`` vectors of a task in one row, in the order of their ids; short vectors end in zeros."""
    columns = rows.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("vec_id", kind="stable")
            for start in range(0, len(batch), size):
                part = batch[start : start + size]
                terms = np.zeros((len(part), width), np.int64)
                for row, values in zip(terms, part.terms):
                    row[: len(values)] = values
                held = {c: terms if c == "terms" else np.array(part[c].tolist(), np.int64) for c in columns}
                yield pd.DataFrame({c: [values.tobytes()] for c, values in held.items()})

    return rows.mapInPandas(pack, ", ".join(f"{c} binary" for c in columns))


def _search(
    anchors: DataFrame, shards: DataFrame, schema: str,
    find: Callable[[dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray], pd.DataFrame],
) -> DataFrame:
    """``find`` for every block of anchors and every block of candidates."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                held = {name: np.frombuffer(value, np.int64) for name, value in pair.items()}
                asked = {name[2:]: value for name, value in held.items() if name.startswith("a_")}
                offered = {name: value for name, value in held.items() if not name.startswith("a_")}
                n, m = len(asked["vec_id"]), len(offered["vec_id"])
                scores = packed_scores(asked["terms"].reshape(n, -1), offered["terms"].reshape(m, -1))
                yield find(asked, offered, scores)

    renamed = anchors.toDF(*(f"a_{c}" for c in anchors.columns))
    return shards.crossJoin(renamed).mapInPandas(search, schema)


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Labelled vectors with each component times ``scale``, rounded down; one row for each id."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    terms = F.transform(x, lambda v: F.floor(v * scale)).alias("terms")
    return (
        vectors.where(F.col("embedding").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), terms)).alias("v"))
        .select("vec_id", "v.label", "v.terms")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """The best hard negatives for each anchor and each of its positives.

    Args:
        vectors: ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
            Rows with a null label or vector, or with a null or non-finite component,
            take no part.  Of rows that share an id the one with the smallest label,
            then vector, counts.  Missing trailing dimensions count as zero.
        is_anchor: condition on ``vec_id`` and ``label``.
        positives: vectors of the same label that each anchor is paired with.
        negatives: negatives for each pair; all of them if there are fewer.
        least_percent, most_percent: range of a negative's score, as parts of the
            positive's score.  A positive with a negative score has no negatives.
        scale: components are multiplied by this and rounded down.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
        ``positive_score`` and ``negative_score``.  Higher scores come first, ties go
        to the smaller id.  Empty input: no rows.
    """
    rows = store(_whole_numbers(vectors, scale), "labelled_vectors")
    width = rows.agg(F.max(F.size("terms"))).first()[0] or 0
    anchors = rows.where(is_anchor)
    shards = store(_blocks(rows, CANDIDATES, width), "candidate_blocks")
    n_blocks = 1 + anchors.count() // ANCHORS

    def close(asked: dict, offered: dict, scores: np.ndarray) -> pd.DataFrame:
        alike = (asked["label"][:, None] == offered["label"]) & (asked["vec_id"][:, None] != offered["vec_id"])
        a, c = best_allowed(scores, alike, positives)
        return pd.DataFrame({"vec_id": asked["vec_id"][a], "other": offered["vec_id"][c], "score": scores[a, c]})

    def between(asked: dict, offered: dict, scores: np.ndarray) -> pd.DataFrame:
        scores = np.where(asked["label"][:, None] != offered["label"], scores, _NONE)
        found = []
        for place in range(positives):
            other, score = (asked[c].reshape(-1, positives)[:, place] for c in ("others", "scores"))
            least, most = -(-least_percent * score // 100), most_percent * score // 100
            a, c = best_allowed(scores, (scores <= most[:, None]), negatives)
            a, c = (x[scores[a, c] >= least[a]] for x in (a, c))
            found.append((asked["vec_id"][a], other[a], score[a], offered["vec_id"][c], scores[a, c]))
        return pd.DataFrame(dict(zip(_FOUND, np.hstack(found))))

    best = Window.partitionBy("vec_id").orderBy(F.desc("score"), "other")
    pairs = (
        _search(_blocks(anchors.repartition(n_blocks), ANCHORS, width), shards,
                "vec_id long, other long, score long", close)
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
        .groupBy("vec_id").agg(F.collect_list(F.struct("score", "other")).alias("found"))
    )
    # Lists of equal length; no negative fits a positive with a score below zero.
    none = F.struct(F.lit(-1).cast("long").alias("score"), F.lit(0).cast("long").alias("other"))
    found = F.concat("found", F.array_repeat(none, F.lit(positives) - F.size("found")))
    asked = store(
        anchors.join(pairs, "vec_id").withColumn("found", found)
        .select("vec_id", "label", "terms", F.col("found.score").alias("scores"), F.col("found.other").alias("others")),
        "anchor_positives",
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _search(
            _blocks(asked.repartition(n_blocks), ANCHORS, width), shards,
            ", ".join(f"{c} long" for c in _FOUND), between,
        )
        .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
