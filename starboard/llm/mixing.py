"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are counted over
the whole corpus.  Raking scales these counts until their totals by source, by
language and by topic all match the targets.  The ratio of fitted to counted
tokens is the probability with which each document of a combination is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import WorkingTables, read_table, store
from starboard.llm.word_hashes import word_hashes

MARGINS = ("source", "lang", "topic")
TOPICS = 8
#: Width of a document's profile of hashed words.
_WIDTH = 1024
#: Profiles are whole numbers up to this, so their sums don't depend on the order of rows.
_UNIT = 4096


def _profile(text: str) -> tuple[np.ndarray, int]:
    """Damped, normalised counts of a text's hashed words, and their number."""
    words = word_hashes(text)
    counts = np.log1p(np.bincount((words >> np.uint64(54)).astype(np.int64), minlength=_WIDTH))
    return np.rint(_UNIT * counts / max(np.linalg.norm(counts), 1e-9)).astype(np.int16), len(words)


def text_profiles(docs: DataFrame) -> DataFrame:
    """``profile`` and ``tokens``, the number of words, of each text, with its ``source`` and ``lang``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles, tokens = [], []
            for text in batch.column("text"):
                profile, n = _profile(text.as_py() or "")
                profiles.append(profile.tobytes())
                tokens.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(profiles, pa.binary()), pa.array(tokens, pa.int64()), batch.column("source"), batch.column("lang")],
                ["profile", "tokens", "source", "lang"],
            )

    columns = {c: F.col(c) if c in docs.columns else F.lit(None) for c in ("source", "lang")}
    group = [F.coalesce(column.cast("string"), F.lit("")).alias(c) for c, column in columns.items()]
    return docs.select(F.col("text").cast("string"), *group).mapInArrow(
        build, "profile binary, tokens long, source string, lang string"
    )


def _sums(profiles: DataFrame, centres: np.ndarray | None, topics: int) -> np.ndarray:
    """Sum of the profiles closest to each centre; without centres, the texts with each word and all texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics, _WIDTH), np.int64)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.int16).reshape(-1, _WIDTH)
            if centres is None:
                sums[0] += (rows > 0).sum(axis=0)
                sums[1, 0] += len(rows)
                continue
            own = (rows.astype(np.float32) @ centres.T.astype(np.float32)).argmax(axis=1)
            for k in np.unique(own):
                sums[k] += rows[own == k].sum(axis=0, dtype=np.int64)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums.ravel()[held])], ["cell", "n"])

    # As many rows as there are cells, whatever the size of the corpus.
    found = profiles.select("profile").mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(topics * _WIDTH, np.int64)
    sums[found["cell"].to_numpy()] = found["n"].to_numpy()
    return sums.reshape(topics, _WIDTH)


def fit_topics(docs: DataFrame, topics: int = TOPICS, tolerance: float = 0.05) -> np.ndarray:
    """Centres of the topics of ``docs``, see ``fit_profiles``."""
    return fit_profiles(store(text_profiles(docs), "topic_profiles"), topics, tolerance)


def fit_profiles(profiles: DataFrame, topics: int = TOPICS, tolerance: float = 0.05) -> np.ndarray:
    """Centres of ``topics`` groups of texts with similar profiles (spherical k-means over all texts).

    Ends when no centre, a vector of length one, moves by more than ``tolerance``.
    """
    seen, size = _sums(profiles, None, 2)
    rarity = np.log((1 + size[0]) / (1 + seen))
    # The fit starts from different texts, however often each is repeated.
    key = F.xxhash64("profile").alias("key")
    keys = [row.key for row in profiles.select(key).distinct().orderBy("key").limit(topics).collect()]
    first = profiles.where(F.xxhash64("profile").isin(keys)).groupBy(key).agg(F.first("profile").alias("profile"))
    centres = np.zeros((topics, _WIDTH))
    for k, row in enumerate(first.orderBy("key").collect()):
        centres[k] = np.frombuffer(row.profile, np.int16) * rarity
    moved = np.inf
    while moved > tolerance:
        sums = _sums(profiles, centres, topics) * rarity
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres)
        moved = np.linalg.norm(before - centres, axis=1).max()
    return centres


def _topic(centres: np.ndarray, profile: np.ndarray) -> str:
    return f"topic {(centres @ profile).argmax()}"


def count_tokens(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``tokens`` of every combination of ``source``, ``lang`` and ``topic``."""

    @F.pandas_udf("string")
    def topic(profiles: pd.Series) -> pd.Series:
        return profiles.map(lambda profile: _topic(centres, np.frombuffer(profile, np.int16)))

    placed = profiles.select("source", "lang", topic("profile").alias("topic"), "tokens")
    return placed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))


def with_topic(docs: DataFrame, centres: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``_topic`` and ``_tokens``, the number of words of the whole text.

    Without ``centres`` the topics are those of ``docs``.
    """
    centres = fit_topics(docs) if centres is None else centres

    @F.pandas_udf("topic string, tokens long")
    def describe(texts: pd.Series) -> pd.DataFrame:
        topics, tokens = [], []
        for text in texts:
            profile, n = _profile(text or "")
            topics.append(_topic(centres, profile))
            tokens.append(n)
        return pd.DataFrame({"topic": topics, "tokens": tokens})

    # Spark would describe each text twice, once to filter by topic, if it took this for cheap to repeat.
    return docs.withColumn("_about", describe.asNondeterministic()("text")).select(
        *docs.columns, F.col("_about.topic").alias("_topic"), F.col("_about.tokens").alias("_tokens")
    )


def tempered(cells: DataFrame, powers: dict[str, float]) -> dict[str, DataFrame]:
    """Targets that raise each margin's tokens to a power: below 1 lifts the small values."""
    return {
        margin: cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        for margin, power in powers.items()
    }


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tables: WorkingTables,
    keep: float = 0.0, tolerance: float = 1e-3,
) -> DataFrame:
    """Scale the tokens of all cells until their shares by each margin match the targets.

    Args:
        cells: a column for each margin, and ``tokens``.
        targets: for each margin its values and their ``share``, in any unit.  What
            values without tokens would get is spread over the others; values
            without a target get nothing.
        tables: where the cells are stored between rounds.
        keep: if given, no cell gets more than all its tokens when this share of the
            corpus is kept.  Where no scaling meets all targets, it ends when the
            shares stand still.
        tolerance: share of all tokens that may still move in the last round.

    Returns:
        ``cells`` with ``before`` and ``fitted``, both as shares of all tokens.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("before", F.col("tokens") / total).withColumn("fitted", F.col("before"))
    wanted = {}
    for margin, shares in targets.items():
        held = cells.where("tokens > 0").select(margin).distinct().join(shares, margin)
        whole = held.agg(F.sum("share")).first()[0] or 1
        wanted[margin] = tables.store(held.withColumn("share", F.col("share") / whole), f"targets_{margin}")
    moved, step = np.inf, 0
    while moved > tolerance:
        cells = cells.withColumn("last", F.col("fitted"))
        for margin, shares in wanted.items():
            factor = (
                cells.groupBy(margin).agg(F.sum("fitted").alias("now")).where("now > 0").join(shares, margin)
                .select(margin, (F.col("share") / F.col("now")).alias("factor"))
            )
            cells = cells.join(factor, margin, "left").withColumn(
                "fitted", F.col("fitted") * F.coalesce("factor", F.lit(0.0))
            ).drop("factor")
        if keep:
            cells = cells.withColumn("fitted", F.least("fitted", F.col("before") / keep))
        cells = tables.store(cells, f"cells_{step}")
        moved = cells.agg(F.sum(F.abs(F.col("fitted") - F.col("last")))).first()[0] or 0
        cells, step = cells.drop("last"), step + 1
    return cells


def mix_documents(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    powers: dict[str, float] | None = None,
    keep: float = 0.5,
    seed: int = 11,
) -> DataFrame:
    """Sample documents so that their tokens meet the target shares.

    Args:
        docs: ``doc_id``, ``text``, ``source``, ``lang`` and any others; a null
            source or language counts as empty, texts may be null or empty.
        targets: for ``source``, ``lang`` and ``topic`` each value's share of tokens
            (columns named as the margin, and ``share``).  Every value has its own.
        powers: without ``targets``, shares follow from the corpus, see ``tempered``.
        keep: share of all tokens to keep; small combinations are kept whole.
        seed: a document is drawn by a hash of this and its id, so repeated rows
            stay or go together and a rerun gives the same sample.

    Returns:
        The kept rows with ``topic``, ``tokens`` and ``keep_probability``; columns of
        these names that ``docs`` has itself stay instead.
    """
    tables = WorkingTables(docs.sparkSession, "mixing")
    profiles = tables.store(text_profiles(docs), "profiles")
    centres = fit_profiles(profiles)
    cells = tables.store(count_tokens(profiles, centres), "counts")
    tables.drop("profiles")
    placed = with_topic(docs, centres).withColumns({f"_{c}": F.coalesce(c, F.lit("")) for c in ("source", "lang")})
    powers = powers or {"source": 0.7, "lang": 0.8, "topic": 0.8}
    fitted = rake(cells, targets or tempered(cells, powers), tables, keep)
    # Documents without a word weigh nothing; they are kept like the average one.
    rate = F.when(F.col("before") > 0, keep * F.col("fitted") / F.col("before")).otherwise(keep)
    rates = fitted.select(*(F.col(margin).alias(f"_{margin}") for margin in MARGINS), rate.alias("_rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    own = {"topic": "_topic", "tokens": "_tokens", "keep_probability": "_rate"}
    return (
        placed.join(rates, [f"_{margin}" for margin in MARGINS])
        .where(draw < F.col("_rate"))
        .select(*docs.columns, *(F.col(c).alias(name) for name, c in own.items() if name not in docs.columns))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of all documents in which small sources, languages and topics weigh more."""
    return mix_documents(read_table(spark, data_dir, "documents"))
