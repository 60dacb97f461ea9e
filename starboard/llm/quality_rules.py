"""Quality rules with robust multivariate outliers, in DataFrame functions only.

Fixed rules reject short texts and texts made of repetition.  The others are
judged against their own kind: for each language and source the minimum
covariance determinant gives the centre and spread of the three quarters of
documents that lie closest together, and a document far from them by Mahalanobis
distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table, store

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Transformed statistics and the least spread that counts in each.
STATISTICS = {"word_length": 0.05, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1}
#: Share of a group's documents that its estimate rests on.
CORE = 0.75
#: Median of a chi-squared variable with as many degrees of freedom as statistics.
CHI2_MEDIAN = 3.357
#: Documents that a group needs for an estimate of its own.
MIN_GROUP = 50


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three which the text holds twice or more."""
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("key"), i.alias("at")
        )),
        1, F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (
            (w.key == F.get(ordered, i + 1).key) | (w.key == F.get(ordered, i - 1).key)
        ))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def length(at: Column) -> Column:
        steps = F.transform(at, lambda k, i: F.least(F.coalesce(F.get(at, i + 1) - k, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    return _with(F.sort_array(windows), lambda ordered: _with(covered(ordered), length))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and words."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    none = F.array().cast("array<string>")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.withColumn(
        "words", F.when(text == "", none).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))
    )
    return split.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)
        ).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _transformed() -> dict[str, Column]:
    """Statistics on scales where good texts scatter evenly."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _groups(rows: DataFrame) -> DataFrame:
    """A group for each language and source; small ones share their language's or the common one."""
    pairs = rows.groupBy("lang_key", "source_key").agg(F.count("*").alias("n"))
    small = pairs.where(F.col("n") < MIN_GROUP).groupBy("lang_key").agg(F.sum("n").alias("pooled"))
    return pairs.join(small, "lang_key", "left").select(
        "lang_key", "source_key",
        F.when(F.col("n") >= MIN_GROUP, F.to_json(F.array("lang_key", "source_key")))
        .when(F.col("pooled") >= MIN_GROUP, F.to_json(F.array("lang_key")))
        .otherwise("[]").alias("group"),
    )


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the group's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, value in enumerate(solved):
            rest = rest - F.col(f"factor_{i}{j}") * value
        solved.append(rest / F.col(f"factor_{i}{i}"))
    return sum((value * value for value in solved), F.lit(0.0))


def _fit(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    d = range(len(names))
    fitted = rows.groupBy("group").agg(
        *(F.avg(names[i]).alias(f"mean_{i}") for i in d),
        *(F.covar_pop(names[i], names[j]).alias(f"covariance_{i}{j}") for i in d for j in range(i + 1)),
    )
    for i in d:
        for j in range(i + 1):
            value = F.col(f"covariance_{i}{j}")
            for k in range(j):
                value = value - F.col(f"factor_{i}{k}") * F.col(f"factor_{j}{k}")
            least = STATISTICS[names[i]] ** 2
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + least) if i == j else value / F.col(f"factor_{j}{j}")
            fitted = fitted.withColumn(f"factor_{i}{j}", value)
    size = sum((F.log(f"factor_{i}{i}") for i in d), F.lit(0.0))
    return fitted.withColumn("log_size", size).drop(*(c for c in fitted.columns if c.startswith("cov")))


def robust_fits(rows: DataFrame, names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group.

    Starts from medians and median deviations and refits on the closest ``CORE``
    of each group until the covariances stop shrinking.
    """
    medians = rows.groupBy("group").agg(
        *(F.percentile_approx(name, 0.5).alias(f"mean_{i}") for i, name in enumerate(names))
    )
    spreads = rows.join(medians, "group").groupBy("group").agg(
        *(F.first(f"mean_{i}").alias(f"mean_{i}") for i in range(len(names))),
        *(
            (1.4826 * F.percentile_approx(F.abs(F.col(name) - F.col(f"mean_{i}")), 0.5) + STATISTICS[name])
            .alias(f"factor_{i}{i}")
            for i, name in enumerate(names)
        ),
    )
    zeros = {f"factor_{i}{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    fits, size = store(spreads.withColumns(zeros), "outlier_fits"), float("inf")
    while True:
        placed = rows.join(fits, "group").select("group", *names, _distance(names).alias("distance"))
        cuts = placed.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("cut"))
        core = placed.join(cuts, "group").where(F.col("distance") <= F.col("cut"))
        fits = store(_fit(core, names), "outlier_fits")
        now = fits.agg(F.sum("log_size")).first()[0]
        if now is None or now > size - 0.01:
            return fits
        size = now


def judge_documents(docs: DataFrame, limit: float = 23.5) -> DataFrame:
    """Statistics and verdict for every document.

    Args:
        docs: ``doc_id``, ``text``, ``lang``, ``source``; others are ignored.  A
            null text has no words and fails; null languages and sources are
            values of their own.  Repeated rows are judged each time.
        limit: squared distance above which a document is an outlier.

    Returns:
        ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
        ``n_repeat_words``, ``base_failed``, ``kept`` and ``distance`` (null for
        documents that failed the fixed rules).  Empty input: no rows.
    """
    names = list(STATISTICS)
    counted = with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = store(
        counted.withColumns({
            "lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit("")),
            "base_failed": failed,
        }).withColumns(_transformed()),
        "document_statistics",
    )
    judged = counted.where(~F.col("base_failed"))
    groups = store(_groups(judged), "outlier_groups")
    placed = judged.join(groups, ["lang_key", "source_key"])
    fits = robust_fits(placed.select("group", *names), names)
    placed = placed.join(fits, "group").withColumn("distance", _distance(names))
    medians = placed.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("median"))
    # The core scatters less than its group; the median sets the distances right.
    scale = CHI2_MEDIAN / F.greatest("median", F.lit(CHI2_MEDIAN))
    placed = placed.join(medians, "group").withColumn("distance", F.col("distance") * scale)
    result = [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
    ]
    return placed.select(*result, (F.col("distance") <= limit).alias("kept"), "distance").unionByName(
        counted.where("base_failed").select(
            *result, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")
        )
    )


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
