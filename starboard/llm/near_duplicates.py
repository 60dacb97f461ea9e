"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Every document becomes a weighted set of five-word shingles.  Improved
consistent weighted sampling draws a signature from it, so that two documents
agree in each value with the probability of their weighted Jaccard similarity.
Documents that agree in a band of values meet in a bucket.

Two searches join most documents of a group.  In them a document is compared with two
others of its bucket: the first one and the one before it.  Further signature values give
the order, which puts similar documents side by side; each band has another one.  In the
second search documents from the largest buckets come first: they are closest to the text
that all copies derive from.  Rows are dealt out by ranges of buckets and order, which
splits large buckets as well.

Then every bucket that still holds several classes is finished: all its documents of
different classes are compared, so no link within a bucket is lost.  Large buckets are cut
into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import WorkingTables, read_table, store
from starboard.llm.word_hashes import mix, shingle_hashes
from starboard.operators.graph import connected_components

SIGNATURE = 32
BAND_ROWS = 6
#: Bands of each search.
BANDS = (range(0, 6), range(6, 32))
#: Shingles share counters; rarer ones than one document in a thousand weigh alike.
COUNTERS = 1 << 18
SHARE = 1 / 1024
#: Documents of a bucket that are compared at once with as many others.
BLOCK = 128

_STRETCH = 1 << 14
_NONE = np.uint64(2**64 - 1)
_ONE = 1 << 20
_MOST_CENTRAL = (1 << 15) - 1


def _counter(shingles: np.ndarray) -> np.ndarray:
    """Counter of each shingle, from the highest bits of its hash."""
    return (shingles >> np.uint64(64 - 18)).astype(np.int64)


def _large_groups(docs: DataFrame, words: int) -> dict[int, int]:
    """Smallest shingle hashes that over a thousandth of the texts share, and how many do.

    Copies of a text mostly share theirs.  There are at most as many such groups as
    ``1 / SHARE``, whatever the size of the corpus.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(shingle_hashes(text.as_py(), words).min(initial=_NONE)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(least, np.uint64).view(np.int64))], ["least"])

    sizes = docs.select("text").mapInArrow(smallest, "least long").groupBy("least").agg(F.count("*").alias("n"))
    found = sizes.where((F.col("n") > 1) & (F.col("n") >= SHARE * docs.count())).collect()
    return {row.least % 2**64: row.n for row in found}


def shingle_weights(docs: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of each counter: 1 for rare shingles, 3/4 for those everywhere.

    The range is narrow so that 0.8 stays close to eight tenths of the shingles.
    A large group of copies counts as one text.  Otherwise its shingles would pass for
    common phrases and weigh less than the few places where the copies differ.
    """
    groups = _large_groups(docs, words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last counter counts the texts.  Whole parts of one text add up alike in any order.
        counts = np.zeros(COUNTERS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), words)
                part = _ONE // groups.get(int(shingles.min(initial=_NONE)), 1)
                counts[_counter(shingles)] += part  # once for each counter
                counts[COUNTERS] += part
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["counter", "n"])

    # As many rows as there are counters, whatever the size of the corpus.
    totals = (
        docs.select("text").mapInArrow(count, "counter long, n long")
        .groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(COUNTERS + 1)
    counts[totals["counter"].to_numpy()] = totals["n"].to_numpy() / _ONE
    n, counts = counts[COUNTERS], counts[:COUNTERS]
    own = np.maximum(counts - np.median(counts), 1)
    rarity = np.log(np.clip(own / max(n, 1), SHARE, 1)) / np.log(SHARE)
    return ((3 + rarity) / 4).astype(np.float32)


def _samplers(seed: int = 5) -> tuple[np.ndarray, ...]:
    """Random draws of the sampling scheme, looked up by parts of a shingle's hash."""
    random = np.random.default_rng(seed)
    step = random.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
    level = np.log(random.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
    shift = random.random(1 << 16, np.float32)
    keys = random.integers(0, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
    return step, level, shift, keys, _rank(step, level, shift, np.float32(0))


def _rank(step: np.ndarray, level: np.ndarray, shift: np.ndarray, log: np.ndarray) -> np.ndarray:
    """What decides which shingle is sampled, from its draws and the logarithm of its weight."""
    return level - step * (np.floor(log / step + shift) - shift + 1)


def signature(shingles: np.ndarray, weights: np.ndarray, samplers: tuple[np.ndarray, ...]) -> np.ndarray:
    """Consistent weighted samples of distinct shingles with positive weights."""
    step, level, shift, keys, plain = samplers
    best = np.full(SIGNATURE, np.inf, np.float32)
    values = np.zeros(SIGNATURE, np.uint64)
    logs = np.log(weights).astype(np.float32)
    for start in range(0, len(shingles), _STRETCH):
        part, log = shingles[start : start + _STRETCH], logs[start : start + _STRETCH]
        draw = ((part * keys[:, None]) >> np.uint64(48)).view(np.int64)
        # Most shingles weigh one, and their ranks are looked up.
        rank, weighed = plain[draw], np.flatnonzero(log)
        if len(weighed):
            some = draw[:, weighed]
            rank[:, weighed] = _rank(step[some], level[some], shift[some], log[weighed])
        first = rank.argmin(axis=1)
        rows = np.arange(SIGNATURE)
        better = rank[rows, first] < best
        best = np.where(better, rank[rows, first], best)
        drawn = draw[rows, first]
        t = np.floor(log[first] / step[drawn] + shift[drawn])
        chosen = part[first] + t.astype(np.int64).astype(np.uint64)
        values = np.where(better, chosen, values)
    return (mix(values) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(weights: np.ndarray, words: int):
    """Signature of each text, and its shingles: the upper halves of their hashes, in order and repeated."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samplers = _samplers()
        for batch in batches:
            signatures, sets = [], []
            for text in batch.column("text"):
                shingles, times = np.unique(shingle_hashes(text.as_py(), words), return_counts=True)
                signatures.append(signature(shingles, times * weights[_counter(shingles)], samplers))
                sets.append(np.repeat((shingles >> np.uint64(32)).astype(np.uint32), times).tobytes())
            flat = pa.array(np.concatenate(signatures) if signatures else [], pa.int32())
            starts = pa.array(np.arange(len(sets) + 1) * SIGNATURE, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.ListArray.from_arrays(starts, flat), pa.array(sets, pa.binary())],
                ["doc_id", "text_key", "signature", "shingles"],
            )

    return sign


def similarity(one: bytes, other: bytes, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sets; two empty ones are equal."""
    (a, n), (b, m) = (np.unique(np.frombuffer(x, np.uint32), return_counts=True) for x in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    wa, wb = n * weights[a >> 14], m * weights[b >> 14]
    shared = np.minimum(wa[i], wb[j]).sum()
    union = wa.sum() + wb.sum() - shared
    return shared / union if union else 1.0


def _alike(weights: np.ndarray, threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("a"), batch.column("b"))
            keep = pa.array(
                [similarity(a.as_py(), b.as_py(), weights) >= threshold for a, b in pairs], pa.bool_()
            )
            yield batch.select(["one", "other"]).filter(keep)

    return compare


def _places(bands: range):
    """Where each signature stands in each band: its bucket, and its order there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("signature").flatten().to_numpy().reshape(-1, SIGNATURE)
            values = values.view(np.uint32).astype(np.uint64)
            for band in bands:
                chosen = np.random.default_rng(band).permutation(SIGNATURE)
                bucket = np.full(len(values), band, np.uint64)
                for column in chosen[:BAND_ROWS]:
                    bucket = mix(bucket ^ values[:, column])
                # Central documents lead; then come six more values with eight bits each.
                order = np.uint64(_MOST_CENTRAL) - batch.column("central").to_numpy().astype(np.uint64)
                for column in chosen[-6:]:
                    order = (order << np.uint64(8)) | (values[:, column] & np.uint64(255))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(order.view(np.int64)),
                     batch.column("doc_id"), batch.column("class_id")],
                    ["bucket", "place", "doc_id", "class_id"],
                )

    return place


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a shared bucket with the first one there and the one before, where their classes differ."""
    before = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.vstack([batch.column(c).to_numpy() for c in ("bucket", "doc_id", "class_id")])
        bucket, doc, kind = rows = np.hstack([before, rows])
        if not len(doc):
            continue
        place = np.arange(len(doc))
        starts = np.append(True, bucket[1:] != bucket[:-1])
        first = np.maximum.accumulate(np.where(starts, place, 0))
        size = np.diff(np.append(np.flatnonzero(starts), len(doc)))[np.cumsum(starts) - 1]
        last = np.where(starts, place, place - 1)
        # The next batch or another task may go on with a bucket at either end.
        before = rows[:, [first[-1], -1]]
        shared = (size > 1) | (bucket == bucket[0]) | (bucket == bucket[-1])
        met = [pa.array(doc[other][shared], mask=(kind == kind[other])[shared]) for other in (first, last)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[shared]), pa.array(doc[shared]), *met, pa.array(size[shared])],
            ["bucket", "doc_id", "first", "before", "size"],
        )


def shared_buckets(signatures: DataFrame, bands: range) -> DataFrame:
    """Documents that share a bucket with others, and whom they meet there first.

    Args:
        signatures: ``doc_id``, ``class_id``, ``signature`` and ``central``; documents
            where this is high come first in their buckets.

    Returns:
        ``bucket``, ``doc_id``, ``size`` of the bucket, and its ``first`` document and the
        one ``before`` this, each null if of the same class.  Some rows are repeated, and
        some buckets have a single row.
    """
    order = ["bucket", "place", "doc_id"]
    return (
        signatures.select("doc_id", "class_id", "central", "signature")
        .mapInArrow(_places(bands), "bucket long, place long, doc_id long, class_id long")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_meetings, "bucket long, doc_id long, first long, before long, size long")
    )


def candidate_pairs(met: DataFrame) -> DataFrame:
    """Pairs of documents of different classes that met in ``shared_buckets``.

    Returns:
        ``one``, ``other`` and ``size``, the total size of the buckets where ``one`` met the other.
    """
    pairs = met.select(F.col("doc_id").alias("one"), F.explode(F.array("first", "before")).alias("other"), "size")
    return pairs.where("other IS NOT NULL").groupBy("one", "other").agg(F.sum("size").alias("size"))


def alike_classes(
    sets: list[bytes], kinds: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Pairs of different classes with a similar pair of documents, one marked ``left`` and one ``right``.

    The same ``similarity`` as for single pairs, computed for all of them by matrix products.
    """
    shingles = [np.frombuffer(x, np.uint32) for x in sets]
    doc = np.repeat(np.arange(len(sets)), [len(x) for x in shingles])
    flat = np.concatenate(shingles)
    # A repeated shingle counts as several: its first occurrence, its second one, and so on.
    place = np.arange(len(flat))
    starts = np.append(True, (flat[1:] != flat[:-1]) | (doc[1:] != doc[:-1]))[: len(flat)]
    nth = place - np.maximum.accumulate(np.where(starts, place, 0))
    weight = weights[flat >> 14].astype(np.float64)
    total = np.bincount(doc, weight, len(sets))
    _, column, held = np.unique(
        (flat.astype(np.uint64) << np.uint64(32)) | nth.astype(np.uint64), return_inverse=True, return_counts=True
    )
    common = held[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    doc, weight = doc[common], weight[common]
    order = np.argsort(column, kind="stable")
    doc, weight, column = doc[order], weight[order], column[order]
    shared = np.zeros((left.sum(), right.sum()))
    for start in range(0, column[-1] + 1 if len(column) else 0, _STRETCH // 4):
        cells = slice(*np.searchsorted(column, [start, start + _STRETCH // 4]))
        has = np.zeros((len(sets), column[cells][-1] + 1 - start))
        weighs = np.zeros(has.shape[1])
        has[doc[cells], column[cells] - start] = 1
        weighs[column[cells] - start] = weight[cells]
        shared += (has[left] * weighs) @ has[right].T
    union = total[left][:, None] + total[right] - shared
    alike = np.divide(shared, union, out=np.ones_like(shared), where=union > 0) >= threshold
    one, other = np.nonzero(alike & (kinds[left][:, None] != kinds[right]))
    pairs = np.sort(np.stack([kinds[left][one], kinds[right][other]]), axis=0)
    return np.unique(pairs, axis=1)


def _compare_blocks(weights: np.ndarray, threshold: float):
    """Similar classes of each pair of blocks; its rows follow each other."""
    key = ["bucket", "a", "b"]

    def links(rows: pa.Table) -> pa.RecordBatch:
        kinds, block = rows["class_id"].to_numpy(), rows["block"].to_numpy()
        found = np.empty((2, 0), np.int64)
        if len(kinds) and (kinds != kinds[0]).any():
            sides = [block == rows[side][0].as_py() for side in ("a", "b")]
            found = alike_classes(rows["shingles"].to_pylist(), kinds, *sides, weights, threshold)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["one", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if not len(rows):
                continue
            keys = np.vstack([rows[c].to_numpy() for c in key])
            starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
            for start, end in zip(starts, starts[1:]):
                yield links(rows.slice(start, end - start))
            rest = rows.slice(starts[-1])
        if rest is not None:
            yield links(rest)

    return compare


def remaining_links(
    met: DataFrame, classes: DataFrame, sets: DataFrame, weights: np.ndarray, threshold: float, block: int = BLOCK
) -> DataFrame:
    """Links between different classes of the same bucket, from comparing all their documents.

    Args:
        met: ``bucket`` and ``doc_id``.
        classes: ``doc_id`` and ``class_id`` of documents that are not alone in their class.
        sets: ``doc_id`` and ``shingles``.
        block: about how many documents of a large bucket are compared with as many others at once.

    Returns:
        ``one`` and ``other``, ids of classes.
    """
    rows = met.select("bucket", "doc_id").join(classes, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    sizes = rows.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "class_id")).alias("main"), F.count("*").alias("classes")
    ).where("classes > 1")
    # The largest class of a large bucket has blocks of its own, which need not meet each other.
    large = F.col("n") > block
    buckets = buckets.select(
        "bucket", F.when(large, F.col("main.class_id")).alias("main"),
        F.when(large, F.ceil((F.col("n") - F.col("main.n")) / block)).otherwise(1).alias("others"),
        F.when(large, F.ceil(F.col("main.n") / block)).otherwise(0).alias("own"),
    )
    in_main, deal = F.col("class_id").eqNullSafe(F.col("main")), F.xxhash64("doc_id")
    dealt = rows.join(buckets, "bucket").withColumns({
        "block": F.when(in_main, F.col("others") + F.pmod(deal, "own")).otherwise(F.pmod(deal, "others")),
        "partner": F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("own")))),
    })
    key = ["bucket", "a", "b"]
    return (
        dealt.select(
            "bucket", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"),
            "block", "doc_id", "class_id",
        )
        .join(sets, "doc_id").repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(_compare_blocks(weights, threshold), "one long, other long").distinct()
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Class of every document; documents of a class are linked by near-duplicate pairs.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.  Null and empty
            texts are copies of each other.  Texts below ``words`` words are one
            shingle.  Repeated rows stay and get the same class.
        threshold: least Jaccard similarity of a pair.

    Returns:
        ``doc_id`` and ``class_id``, the smallest id of its class.  Empty input: no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    tables = WorkingTables(docs.sparkSession, "near_duplicates")
    weights = shingle_weights(docs, words)
    signed = tables.store(
        docs.select("doc_id", F.md5("text").alias("text_key"), "text").mapInArrow(
            _sign(weights, words), "doc_id long, text_key string, signature array<int>, shingles binary"
        ),
        "signed",
    )
    # Exact copies: one document stands for each text.
    texts = tables.store(signed.groupBy("text_key").agg(F.min("doc_id").alias("first")), "texts")
    distinct = tables.store(
        signed.drop("text_key").join(texts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]),
        "distinct",
    )
    keys = tables.store(signed.select("doc_id", "text_key"), "keys")
    tables.drop("signed")
    sets, links, buckets = distinct.select("doc_id", "shingles"), None, []
    for search, bands in enumerate(BANDS):
        signatures = distinct.select("doc_id", "signature")
        if links is None:
            signatures = signatures.withColumns({"class_id": F.col("doc_id"), "central": F.lit(0)})
        else:
            found = connected_components(links).toDF("doc_id", "into")
            signatures = signatures.join(central.join(found, "doc_id", "left"), "doc_id", "left").select(
                "doc_id", "signature", F.coalesce("into", "doc_id").alias("class_id"),
                F.coalesce("central", F.lit(0)).alias("central"),
            )
        buckets.append(tables.store(shared_buckets(signatures, bands), f"buckets_{search}"))
        pairs = tables.store(candidate_pairs(buckets[-1]), f"pairs_{search}")
        if links is None:
            scale = F.least(1000 * F.log2(1 + F.sum("size")), F.lit(_MOST_CENTRAL)).cast("int")
            central = tables.store(pairs.groupBy(F.col("one").alias("doc_id")).agg(scale.alias("central")), "central")
        alike = (
            pairs.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
            .join(sets.toDF("one", "a"), "one").join(sets.toDF("other", "b"), "other")
            .select("one", "other", "a", "b").mapInArrow(_alike(weights, threshold), "one long, other long")
        )
        links = tables.store(alike if links is None else alike.unionByName(links), f"links_{search}")
        tables.drop(f"pairs_{search}")
    classes = connected_components(links).toDF("doc_id", "class_id")
    met = buckets[0].unionByName(buckets[1])
    rest = tables.store(remaining_links(met, classes, sets, weights, threshold), "remaining_links")
    tables.drop("distinct", "buckets_0", "buckets_1")
    merged = connected_components(rest).toDF("class_id", "into")
    return (
        keys.join(texts, "text_key").join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
        .withColumn("class_id", F.coalesce("class_id", "first")).join(merged, "class_id", "left")
        .select("doc_id", F.coalesce("into", "class_id").alias("class_id"))
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each class stays, once."""
    classes = store(near_duplicate_classes(docs, threshold), "document_classes")
    # The few documents that go are the small side, so texts need not move for them.
    gone = classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = classes.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once.select(docs.columns)).select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
