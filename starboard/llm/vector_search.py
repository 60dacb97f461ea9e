"""Exact top-k inner-product search over integer vectors with MaxScore pruning.

Each dimension is a query term whose postings are the vectors with a value
there.  Bounds on what a dimension can add split the terms of a block of
queries: the essential ones are scored for every vector, the others only for
vectors that can still reach the k-th best score.  Vectors are scored shard by
shard and the shards' winners are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starboard.llm.tables import read_table, store

_BLOCK = "ids binary, vectors binary"
_HITS = "query_id long, vec_id long, score long"

#: Largest magnitude up to which sums of integers are exact in a double.
_EXACT = 2.0**53


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``terms``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("terms")
    )


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack up to ``rows`` vectors of a task into one row; shorter vectors end in zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, terms = [], []

        def block() -> pd.DataFrame:
            matrix = np.zeros((len(ids), max(map(len, terms))), np.int64)
            for row, values in zip(matrix, terms):
                row[: len(values)] = values
            packed = [np.array(ids, np.int64).tobytes()], [matrix.tobytes()]
            return pd.DataFrame(dict(zip(("ids", "vectors"), packed)))

        for batch in batches:
            for vec_id, values in zip(batch.vec_id, batch.terms):
                ids.append(vec_id)
                terms.append(values)
                if len(ids) == rows:
                    yield block()
                    ids, terms = [], []
        if ids:
            yield block()

    return vectors.mapInPandas(pack, _BLOCK)


def best_of(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best (query, score, id) rows of each query, ties to the smaller id."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < k]


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray,
    best: np.ndarray, k: int,
) -> np.ndarray:
    """``best`` updated with the vectors of one shard.

    ``best`` holds rows of query position, score and vector id.
    """
    width = max(queries.shape[1], shard.shape[1])
    queries, shard = (
        np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, shard)
    )
    largest = float(abs(queries).max(initial=0)) * float(abs(shard).max(initial=0)) * width
    kind = np.float64 if largest < _EXACT else np.int64
    queries, shard = queries.astype(kind), shard.astype(kind)
    # What each dimension can add at most to each query's score.
    bounds = np.maximum(queries * shard.max(axis=0), queries * shard.min(axis=0))
    order = np.argsort(-bounds.sum(axis=0), kind="stable")
    queries, shard, bounds = queries[:, order], shard[:, order], bounds[:, order]
    rest = np.hstack([bounds[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(queries), 1), kind)])
    found, start = np.bincount(best[:, 0], minlength=len(queries)), 0
    while start < len(shard):
        # A short first stretch sets the thresholds for the rest.
        stop = start + (4096 if (found >= k).all() else 4 * k)
        part, part_ids = shard[start:stop], ids[start:stop]
        threshold = np.full(len(queries), -np.inf)
        last = np.flatnonzero(np.diff(best[:, 0], append=-1))
        full = found[best[last, 0]] >= k
        threshold[best[last[full], 0]] = best[last[full], 1]
        # Terms from ``split`` on can't lift a vector over any threshold by themselves.
        split = int(np.argmax((rest < threshold[:, None]).all(axis=0))) if full.any() else width
        split = split if (rest[:, split] < threshold).all() else width
        partial = queries[:, :split] @ part[:, :split].T
        q, v = np.nonzero(partial + rest[:, split, None] >= threshold[:, None])
        score = partial[q, v]
        if split < width:
            score = score + np.einsum("ij,ij->i", queries[q, split:], part[v, split:])
        keep = (score >= threshold[q]) & (part_ids[v] != query_ids[q])
        fresh = np.column_stack([q[keep], score[keep].astype(np.int64), part_ids[v[keep]]])
        best = best_of(np.vstack([best, fresh.astype(np.int64)]), k)
        found, start = np.bincount(best[:, 0], minlength=len(queries)), stop
    return best


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 4096
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    Args:
        vectors: ``vec_id`` and ``terms`` (integers, see ``quantize``); other
            columns are ignored.  Missing trailing dimensions count as zero.
        is_query: which vectors are queries; each is compared with all vectors
            but itself.
        k: results per query; all of them if there are fewer.
        block_rows: queries that are scored together.

    Returns:
        ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the
        smaller id.  No queries: no rows.
    """
    columns = vectors.select("vec_id", "terms")
    asked = columns.where(is_query)
    n_blocks = 1 + asked.count() // block_rows
    queries = store(
        _blocks(asked.repartition(n_blocks), block_rows).toDF("query_ids", "queries"),
        "query_blocks",
    )
    shards = _blocks(columns, 4 * block_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = (np.frombuffer(x, np.int64) for x in (row.query_ids, row.ids))
                running[row.query_ids] = search_shard(
                    np.frombuffer(row.queries, np.int64).reshape(len(query_ids), -1), query_ids,
                    np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1), ids,
                    running.get(row.query_ids, np.empty((0, 3), np.int64)), k,
                )
        for packed, best in running.items():
            query_ids = np.frombuffer(packed, np.int64)
            yield pd.DataFrame(
                {"query_id": query_ids[best[:, 0]], "vec_id": best[:, 2], "score": best[:, 1]}
            )

    # Blocks of the stated queries meet every shard once.
    hits = shards.crossJoin(queries).mapInPandas(search, _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
