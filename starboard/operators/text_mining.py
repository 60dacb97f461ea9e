"""Review-text analytics: frequent words per rating and near-duplicate reviews."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.text import letter_words, word_count, word_set
from starboard.operators.joins import spread_join


def review_word_counts_by_rating(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of distinct reviews at each star rating 1 to 5.

    Words are exploded and counted with partial aggregation, then ranked per
    rating with a window limited to k rows per group before the shuffle.
    """
    words = (
        clean.distinct()
        .where(F.col("star_rating").between(1, 5))
        .select("star_rating", F.explode(letter_words("review_body")).alias("word"))
    )
    counts = words.groupBy("star_rating", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("star_rating").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("star_rating", F.col("rank").cast("int"), "word", "occurrences")


def telling_products(reviews: DataFrame, min_score: float) -> DataFrame:
    """Products with ``low_reviews`` and ``other_reviews`` enough for a word to score ``min_score``.

    No word scores higher than one that all low reviews hold and no other does.
    """
    low, other = F.col("low_reviews"), F.col("other_reviews")
    most = 2 * (low * F.ln((low + other) / low) + other * F.ln((low + other) / other))
    # The margin covers rounding.
    return reviews.where((low > 0) & (other > 0)).where(most >= min_score - 1e-6)


def product_complaint_words(by_product: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words that mark a product's low-rated reviews against its other reviews.

    ``by_product`` is the product detail table.  A word's score is the log-likelihood
    ratio of its two-by-two table: low or other reviews, with or without the word.  The
    default keeps words that chance alone would bring up once in a thousand.  Reviews
    are counted per product and word before the shuffle, so a product with very many
    reviews costs one row for each of its words and tasks.  Products with too few reviews
    for any word to reach ``min_score`` are left out before their words are counted.
    """
    low = F.col("star_rating") <= 2

    def counted(suffix: str) -> list:
        return [F.count_if(low).alias(f"low_{suffix}"), F.count_if(~low).alias(f"other_{suffix}")]

    reviews = telling_products(by_product.groupBy("product_id").agg(*counted("reviews")), min_score)
    # Rows of a product meet in few tasks, so its words are counted there almost once.
    told = spread_join(by_product, reviews.select("product_id"), ["product_id"], F.col("review_id"))
    words = told.select(
        "product_id", "star_rating", F.explode(F.array_distinct(letter_words("review_body"))).alias("word")
    )
    found = words.groupBy("product_id", "word").agg(*counted("with"))
    tables = found.join(reviews, "product_id")
    has = F.col("low_with") + F.col("other_with")
    total = F.col("low_reviews") + F.col("other_reviews")

    def cell(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)

    score = 2 * sum(
        cell(F.col(f"{kind}_with"), F.col(f"{kind}_reviews"), has)
        + cell(F.col(f"{kind}_reviews") - F.col(f"{kind}_with"), F.col(f"{kind}_reviews"), total - has)
        for kind in ("low", "other")
    )
    more_often = F.col("low_with") * F.col("other_reviews") > F.col("other_with") * F.col("low_reviews")
    return tables.where(more_often).withColumn("score", score).where(F.col("score") >= min_score).select(
        "product_id", "word", "low_with", "low_reviews", "other_with", "other_reviews", "score"
    )


def _hashed(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word."""
    encoded = words.dictionary_encode()
    digests = b"".join(blake2b(w.encode(), digest_size=8).digest() for w in encoded.dictionary.to_pylist())
    return np.frombuffer(digests, np.uint64)[encoded.indices.to_numpy()]


def _bands(bands: int, rows_per_band: int):
    """Bucket of each word set in each band, from the MinHash values of its words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.random.default_rng(3).integers(0, 2**63, (bands, rows_per_band, 2), np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            words = pc.split_pattern(batch.column("words"), " ")
            hashes = _hashed(words.flatten())
            starts = np.append(0, np.cumsum(words.value_lengths().to_numpy())[:-1])
            for band in range(bands):
                bucket = np.full(len(batch), band, np.uint64)
                for flip, factor in draws[band]:
                    mixed = (hashes ^ flip) * (factor | np.uint64(1))
                    mixed ^= mixed >> np.uint64(32)
                    bucket = (bucket ^ np.minimum.reduceat(mixed, starts)) * np.uint64(0x9E3779B97F4A7C15)
                    bucket ^= bucket >> np.uint64(29)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), batch.column("set_key")], ["bucket", "set_key"]
                )

    return sign


def candidate_sets(sets: DataFrame, bands: int = 26, rows_per_band: int = 8) -> DataFrame:
    """(key_a, key_b): word sets that share a band of MinHash values.

    ``sets`` has ``set_key`` and ``words``, the set's distinct words with spaces between.
    """
    banded = sets.select("set_key", "words").mapInArrow(_bands(bands, rows_per_band), "bucket long, set_key long")
    # There is a row for each set and band, too many to broadcast.
    a, b = banded.toDF("bucket", "key_a"), banded.toDF("bucket", "key_b").hint("merge")
    return a.join(b, "bucket").where(F.col("key_a") < F.col("key_b")).select("key_a", "key_b").distinct()


def near_duplicate_reviews(
    staged: DataFrame,
    min_words: int = 10,
    min_similarity: float = 0.8,
    bands: int = 26,
    rows_per_band: int = 8,
) -> DataFrame:
    """Pairs of different reviews whose word sets have Jaccard similarity >= min_similarity.

    Candidates come from MinHash locality-sensitive hashing: a signature of
    ``bands * rows_per_band`` MinHash values is cut into bands, and reviews
    sharing a band value become candidates.  With 26 bands of 8 rows a pair at
    similarity 0.8 is found with probability 0.99, one at 0.9 with over 0.99999.
    Reviews that merely share common words, at 0.2, meet once in 15,000 pairs, so
    that candidates don't outgrow the reviews.  Identical word sets are
    collapsed to one set before banding, so copies of a popular text cost one
    signature, not one per copy.  Every candidate's exact similarity is then
    computed from the word sets and filtered, so no reported pair is below the
    threshold.
    """
    # A word set travels as one text, its words in order; words hold no spaces.
    docs = (
        staged.where(F.col("review_id").isNotNull() & F.col("review_body").isNotNull())
        .where(word_count("review_body") >= min_words)
        .select("review_id", F.array_join(F.sort_array(word_set("review_body")), " ").alias("words"))
        .withColumn("set_id", F.md5("words"))
        .withColumn("set_key", F.xxhash64("set_id"))
    )
    # Buckets and candidates carry a short key.  Should two sets share one, both are compared.
    sets = docs.select("set_key", "set_id", "words").repartition("set_key").dropDuplicates(["set_key", "set_id"])
    wa, wb = F.split("wa", " "), F.split("wb", " ")
    scored = (
        candidate_sets(sets, bands, rows_per_band)
        .join(sets.toDF("key_a", "set_a", "wa").hint("merge"), "key_a")
        .join(sets.toDF("key_b", "set_b", "wb").hint("merge"), "key_b")
        .select(
            "set_a",
            "set_b",
            (F.size(F.array_intersect(wa, wb)).cast("double") / F.size(F.array_union(wa, wb))).alias("similarity"),
        )
        .where(F.col("similarity") >= min_similarity)
    )
    members = docs.select("set_id", "review_id").distinct()
    # Pairs of sets, plus each set with itself (reviews sharing one word set).
    same = members.groupBy("set_id").count().where("count > 1").select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity")
    )
    set_pairs = scored.unionByName(same)
    pairs = (
        set_pairs.join(members.toDF("set_a", "id_a"), "set_a")
        .join(members.toDF("set_b", "id_b"), "set_b")
        .where(F.col("id_a") != F.col("id_b"))
        .select(
            F.least("id_a", "id_b").alias("review_id_a"),
            F.greatest("id_a", "id_b").alias("review_id_b"),
            "similarity",
        )
    )
    return pairs.groupBy("review_id_a", "review_id_b").agg(F.max("similarity").alias("similarity"))
