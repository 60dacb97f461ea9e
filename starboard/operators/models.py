"""Learned review models: reviewer-bias-adjusted product scores, a rating classifier
for review texts, and product recommendations.

All three train on Spark: the bias model by conjugate gradients over grouped
sums and joins, the text
classifier with a Spark ML pipeline, and the recommender with Spark ML's
alternating least squares.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.cleaning import distinct_rows
from starboard.operators.iterative import cut_lineage
from starboard.operators.joins import spread_join
from starboard.operators.ordering import with_position

# ---- bias-adjusted product scores ---------------------------------------------------------


def _through_customers(pairs: DataFrame, reg: float, value: F.Column) -> DataFrame:
    """Per product: the sum over its ratings of what each customer's offset takes from ``value``."""
    offsets = pairs.groupBy("customer_id").agg((F.sum(value) / (F.sum("n") + F.lit(reg))).alias("b"))
    return (
        pairs.select("customer_id", "product_id", "n", "s")
        .join(offsets, "customer_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("n") * F.col("b")).alias("taken"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    )


def bias_adjusted_scores(
    by_product: DataFrame, reg: float = 10.0, accuracy: float = 1e-3
) -> DataFrame:
    """Product quality corrected for reviewer harshness.

    Minimises sum (r - mu - b_c - q_p)^2 + reg * (sum b_c^2 + sum q_p^2) over
    customer offsets b_c and product offsets q_p, with mu the mean rating.
    The customer offsets follow from the product offsets, which leaves linear
    equations in q alone.  Preconditioned conjugate gradients solve them; a step
    is two joins and two grouped sums.  No eigenvalue of the equations is below
    ``reg``, so once the residual's norm is at most ``reg * accuracy``, every
    offset is within ``accuracy`` of the minimiser.
    """
    ratings = by_product.where(
        F.col("star_rating").between(1, 5) & F.col("customer_id").isNotNull()
    ).select("customer_id", "product_id", F.col("star_rating").cast("double").alias("r"))
    pairs = cut_lineage(
        ratings.groupBy("customer_id", "product_id").agg(F.count("r").alias("n"), F.sum("r").alias("s"))
    )
    mu = pairs.agg(F.sum("s") / F.sum("n")).first()[0]
    if mu is None:
        return pairs.sparkSession.createDataFrame(
            [], "product_id string, ratings bigint, quality double, score double"
        )
    pairs = pairs.withColumn("s", F.col("s") - F.lit(mu) * F.col("n"))
    weight = F.col("n") + F.lit(reg)
    state = _through_customers(pairs, reg, F.col("s")).select(
        "product_id", "n", F.lit(0.0).alias("q"), (F.col("s") - F.col("taken")).alias("rest")
    ).withColumn("step", F.col("rest") / weight)
    while True:
        state = cut_lineage(state)
        moved = _through_customers(
            pairs.join(state.select("product_id", "step"), "product_id"), reg, F.col("n") * F.col("step")
        )
        state = cut_lineage(
            state.join(moved.select("product_id", "taken"), "product_id")
            .withColumn("image", weight * F.col("step") - F.col("taken"))
        )
        rest, image = F.col("rest"), F.col("image")
        norm, now, curve, cross, square = state.agg(
            F.sum(rest * rest), F.sum(rest * rest / weight), F.sum(F.col("step") * image),
            F.sum(rest * image / weight), F.sum(image * image / weight),
        ).first()
        if norm**0.5 <= reg * accuracy:
            break
        size = now / curve
        turn = max(now - 2 * size * cross + size * size * square, 0.0) / now
        state = state.select(
            "product_id", "n",
            (F.col("q") + size * F.col("step")).alias("q"), (rest - size * image).alias("rest"),
            ((rest - size * image) / weight + turn * F.col("step")).alias("step"),
        )
    return state.select(
        "product_id", F.col("n").alias("ratings"), F.col("q").alias("quality"),
        (F.lit(mu) + F.col("q")).alias("score"),
    )


# ---- review-text rating classifier ----------------------------------------------------------


def review_text(df: DataFrame) -> F.Column:
    return F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit("")))


def labelled_reviews(clean: DataFrame) -> DataFrame:
    """Distinct clean reviews with a body and rating 1, 2, 4 or 5; label 1.0 for 4 and 5."""
    rows = distinct_rows(
        clean.where(F.col("review_body").isNotNull() & F.col("star_rating").isin(1, 2, 4, 5)),
        ["review_id", "review_date", "star_rating", "review_headline", "review_body"],
    )
    return rows.withColumn("label", F.when(F.col("star_rating") >= 4, 1.0).otherwise(0.0))


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Text to hashed term frequencies, IDF weights, then logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=60, regParam=0.02, elasticNetParam=0.0),
        ]
    )


def train_sentiment(clean: DataFrame, before: str, model_path: str | None = None) -> PipelineModel:
    """Fit the classifier on labelled reviews dated before ``before``; save it when asked."""
    train = labelled_reviews(clean).where(F.col("review_date") < F.lit(before).cast("date"))
    model = sentiment_pipeline().fit(train.select(review_text(train).alias("text"), "label"))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_sentiment(model: PipelineModel, clean: DataFrame, since: str) -> DataFrame:
    """p_high for labelled reviews dated ``since`` or later, reading only their text."""
    rows = labelled_reviews(clean).where(F.col("review_date") >= F.lit(since).cast("date"))
    unlabelled = rows.select("review_id", "review_date", review_text(rows).alias("text"))
    scored = model.transform(unlabelled)
    return scored.select(
        "review_id", "review_date", vector_to_array("probability")[1].alias("p_high")
    )


# ---- product recommendations ---------------------------------------------------------------


def _dense_ids(ids: DataFrame, column: str, name: str) -> DataFrame:
    """Number distinct ids 0..n-1 in code point order, without funnelling them through one task."""
    numbered = with_position(ids.select(column).distinct(), [F.col(column).asc()], name=name)
    return numbered.withColumn(name, (F.col(name) - 1).cast("int"))


def _dot(a: str, b: str, rank: int) -> F.Column:
    return sum((F.col(a)[i] * F.col(b)[i] for i in range(rank)), F.lit(0.0))


def within_reach(users: DataFrame, items: DataFrame, rank: int, grid: int = 32) -> tuple[DataFrame, DataFrame]:
    """Users with the ``cell`` of their direction, and the items each cell's users may have among their best.

    ``users`` have factors ``uf`` and a ``depth``, the number of best items they want;
    ``items`` have factors ``vf``.  A cell is a cube of side 1/``grid``, so for every user in
    it an item's affinity, divided by the length of ``uf``, is within half the cube's diagonal
    times the length of ``vf`` of the affinity at its centre.  An item is out of reach if
    ``depth`` others are certainly better.  Only cells, not users, are compared with all items.
    Users without any direction like all items equally and are left out.
    """
    length = F.sqrt(_dot("uf", "uf", rank))
    corner = F.array(*(F.floor(F.col("uf")[i] / length * grid) for i in range(rank)))
    placed = users.where(length > 0).withColumn("cell", corner)
    wanted = cut_lineage(placed.select("cell", "depth").distinct())

    middle = sum((F.col("vf")[i] * (F.col("cell")[i] + 0.5) / grid for i in range(rank)), F.lit(0.0))
    # A little more than half the diagonal, which covers rounding.
    slack = F.sqrt(_dot("vf", "vf", rank)) * (rank**0.5 / (2 * grid) * 1.001)
    sized = items.withColumn("_slack", slack)
    least = sized.crossJoin(F.broadcast(wanted.select("cell").distinct())).select(
        "cell", (middle - F.col("_slack")).alias("_least")
    )
    # Counts by steps of three per cent show how many items are certainly better than a value.
    steps = least.groupBy("cell", F.floor(F.asinh(F.col("_least") * 1e6) * 32).alias("_step")).agg(
        F.min("_least").alias("_least"), F.count(F.lit(1)).alias("_items")
    )
    downwards = Window.partitionBy("cell").orderBy(F.col("_step").desc())
    better = steps.withColumn("_items", F.sum("_items").over(downwards))
    limits = cut_lineage(
        wanted.join(better, "cell")
        .groupBy("cell", "depth")
        .agg(F.max(F.when(F.col("_items") >= F.col("depth"), F.col("_least"))).alias("_limit"))
    )
    reached = sized.crossJoin(F.broadcast(limits)).where(
        F.col("_limit").isNull() | (middle + F.col("_slack") >= F.col("_limit"))
    )
    return placed, reached.drop("_slack", "_limit")


def best_by_affinity(users: DataFrame, items: DataFrame, rank: int) -> DataFrame:
    """Each user's ``depth`` items of highest affinity, ties by ``product_id``, with all columns of both."""
    placed, reached = within_reach(users, items, rank)
    pairs = spread_join(placed, reached, ["cell", "depth"], F.col("customer_id"))
    best = Window.partitionBy("customer_id").orderBy(_dot("uf", "vf", rank).desc(), F.col("product_id").asc())
    return pairs.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= F.col("depth")).drop(
        "cell", "_place"
    )


def recommend_products(
    clean: DataFrame,
    before: str = "2016-01-01",
    k: int = 10,
    min_products: int = 5,
    affinity_weight: float = 5.0,
    rank: int = 2,
    reg: float = 0.1,
    alpha: float = 1.0,
    max_iter: int = 15,
    seed: int = 7,
) -> DataFrame:
    """Top-k unreviewed products for each active reviewer, learned from who reviewed what.

    Two signals are learned from the review history before ``before``: how
    many distinct reviewers each product has (popularity) and implicit-feedback
    ALS factors of reviewers and products (affinity).  Each active reviewer
    (at least ``min_products`` distinct products) gets candidates from both:
    the reviewer's own top ALS products and the most popular products, each
    list deep enough to keep k after removing products already reviewed.
    That depth is k plus the reviewer's product count, rounded up to a power
    of two, so the exclusion is exact and the candidate count grows with each
    reviewer's history, not with the catalogue.  Candidates are scored by log
    popularity plus ``affinity_weight`` times the ALS affinity and the best k
    are kept.
    """
    history = (
        clean.where(F.col("customer_id").isNotNull() & (F.col("review_date") < F.lit(before).cast("date")))
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("strength"))
    )
    history = cut_lineage(history)
    reviewed = history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviewed"))
    depth_bucket = F.pow(F.lit(2), F.ceil(F.log2(F.col("reviewed") + F.lit(k)))).cast("int")
    active = cut_lineage(
        reviewed.where(F.col("reviewed") >= min_products).select("customer_id", depth_bucket.alias("depth"))
    )
    if active.isEmpty():
        return clean.sparkSession.createDataFrame([], "customer_id string, rank int, product_id string")

    users = cut_lineage(_dense_ids(history, "customer_id", "user"))
    items = cut_lineage(_dense_ids(history, "product_id", "item"))
    popularity = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    popular = with_position(popularity, [F.col("reviewers").desc(), F.col("product_id").asc()], "pop_rank")
    train = history.join(users, "customer_id").join(items, "product_id")
    model = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank,
        regParam=reg, alpha=alpha, maxIter=max_iter, seed=seed, coldStartStrategy="drop",
        checkpointInterval=5,
    ).fit(train)
    active = cut_lineage(
        active.join(users, "customer_id").join(model.userFactors.toDF("user", "uf"), "user").drop("user")
    )
    catalogue = cut_lineage(
        popular.join(items, "product_id").join(model.itemFactors.toDF("item", "vf"), "item").drop("item")
    )

    # Each reviewer looks up the popular products by rank, as many as their depth; every
    # reviewer asks for the first ranks, so these lookups are spread over many tasks.
    ranks = F.sequence(F.lit(1).cast("bigint"), F.col("depth").cast("bigint"))
    wanted = active.withColumn("pop_rank", F.explode(ranks))
    most_popular = spread_join(wanted, catalogue, ["pop_rank"], F.col("customer_id"))
    score = F.log1p(F.col("reviewers").cast("double")) + F.lit(affinity_weight) * _dot("uf", "vf", rank)
    scored = (
        best_by_affinity(active, catalogue, rank)
        .unionByName(most_popular)
        .select("customer_id", "product_id", score.alias("score"))
        .distinct()
        .join(history.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("customer_id", F.col("rank").cast("int"), "product_id")
