"""Secrets in texts by patterns and by tests of randomness, in DataFrame functions only.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Any other long run of key characters goes through three tests for its
inferred encoding: how evenly it uses the alphabet (chi-squared), how often it
changes between kinds of characters (runs), and whether vowels and consonants
alternate as in words (serial correlation).  Long strings give stronger evidence,
so false discoveries are controlled among strings of like length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_table

#: Pattern of each kind, the group that must be long, and its least length; in output order.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
RANDOM = "random"
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
#: Lengths at which a new class of candidates begins.
LENGTHS = (20, 32, 48, 96)
#: Share of false discoveries that is accepted.
FALSE_SHARE = 0.001
MASK = "[secret]"

_BLOCK = 256
_SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def _gather(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, for a short array.

    The results are gathered in a string: the state is copied at every step, and
    a string is copied far faster than an array.
    """
    none = F.struct(F.lit(0).alias("last"), F.lit("").alias("all"))

    def step(state: Column, value: Column) -> Column:
        last = combine(state["last"], value)
        return F.struct(last.alias("last"), F.concat(state["all"], last.cast("string"), F.lit(",")).alias("all"))

    results = F.split(F.aggregate(values, none, step, lambda state: state["all"]), ",")
    return F.array_compact(F.transform(results, lambda result: result.try_cast("int")))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, block by block and then across blocks."""

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), _gather(F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1))), combine))
        return F.flatten(F.array_compact(F.zip_with(
            blocks, before, lambda block, at: F.transform(block, lambda value: combine(at, value))
        )))

    def split(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
        return _with(F.transform(starts, lambda start: _gather(F.slice(values, start, _BLOCK), combine)), joined)

    return _with(values, split)


def _matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Places of all matches in code points, from the lengths of what lies between them."""
    # Gaps, matches and values side by side; the text after the last match has no match of its own.
    parts = F.arrays_zip(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
    )

    def spans(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["0"]) + F.coalesce(F.length(part["1"]), F.lit(0)))
        places = F.zip_with(parts, _running(sizes, lambda at, size: at + size), lambda part, end: F.struct(
            (end - F.length(part["1"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            part["2"].alias("value"),
        ))
        return F.filter(places, lambda span: F.length(span["value"]) >= least)

    return F.when(text.rlike(pattern), _with(parts, spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def randomness(value: Column) -> Column:
    """Combined score of the tests; about standard normal for words, high for random strings."""
    n = F.length(value).cast("double")
    hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    letters = value.rlike("^(?:[A-Z]?[a-z]+|[A-Z]+)$")
    symbols = F.when(hexadecimal, 16.0).when(letters, 26.0).otherwise(64.0)
    # How unevenly words use the alphabet: symbols times the chance that two letters agree, less 1.
    uneven = F.when(hexadecimal, 3.5).when(letters, 0.7).otherwise(3.2)
    chars = F.split(value, "")
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)),
    )
    chi2 = symbols * squares / n - n
    expected = symbols - 1 + n * uneven
    evenness = (expected - chi2) / F.sqrt(2 * (symbols - 1 + 2 * n * uneven))
    # Words change between small, capital, digit and sign about once in ten characters.
    kinds = F.translate(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"),
        "+/_=", "----",
    )
    changes = F.regexp_count(kinds, F.lit("a(?=[^a])|A(?=[^A])|0(?=[^0])|-(?=[^-])"))
    runs = (changes - 0.1 * (n - 1)) / F.sqrt(0.09 * (n - 1))
    # After a vowel, words seldom go on with a vowel.
    vowels = F.regexp_count(value, F.lit("[aeiouAEIOU]")) / n
    double = F.regexp_count(value, F.lit("[aeiouAEIOU](?=[aeiouAEIOU])")) / n
    serial = (double - vowels * vowels) / F.greatest(vowels * (1 - vowels), F.lit(0.05))
    alternation = (serial + 0.25) * F.sqrt(n)
    return (2 * evenness + 2 * F.least(runs, F.lit(10.0)) + F.least(alternation, F.lit(3.0))) / 3.0


def _chance(score: Column) -> Column:
    """Upper tail of the normal distribution, as the negative decimal logarithm."""
    return _with(score, lambda z: F.log10(1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0)))))


def _length_class(value: Column) -> Column:
    return sum(((F.length(value) >= least).cast("int") for least in LENGTHS), F.lit(0))


def _candidates(text: Column) -> Column:
    return _matches(text, CANDIDATE, 1, LENGTHS[0], len(KINDS))


def discovery_limits(docs: DataFrame) -> dict[int, float]:
    """Least evidence for each length class at which few discoveries are false.

    Counts all candidates by evidence and applies the step-up rule of Benjamini
    and Hochberg to the counts.  A class without a discovery has no limit.
    """
    value = F.explode(F.transform(_candidates(F.coalesce("text", F.lit(""))), lambda c: c["value"]))
    bins = (
        docs.select(value.alias("value"))
        .select(
            _length_class(F.col("value")).alias("length_class"),
            F.floor(F.least(_chance(randomness(F.col("value"))), F.lit(60.0)) * 10).alias("bin"),
        )
        .groupBy("length_class", "bin").agg(F.count("*").alias("n"))
    )
    # At most 601 bins of 4 classes.
    above = bins.alias("a").join(bins.alias("b"), "length_class").groupBy("length_class", "a.bin").agg(
        F.sum(F.when(F.col("b.bin") >= F.col("a.bin"), F.col("b.n")).otherwise(0)).alias("found"),
        F.sum("b.n").alias("all"),
    )
    significant = F.col("bin") / 10 >= F.log10(F.col("all") / (FALSE_SHARE * F.col("found")))
    limits = above.where(significant).groupBy("length_class").agg(F.min("bin").alias("bin"))
    return {row.length_class: row.bin / 10 for row in limits.collect()}


def _outside_matches(spans: Column) -> Column:
    """Sorted ``spans`` without the candidates that lie inside one match of a pattern."""

    def outside(spans: Column) -> Column:
        ends = F.transform(spans, lambda span: F.when(span["rank"] < len(KINDS), span["end"]).otherwise(0))
        return F.array_compact(F.zip_with(spans, _running(ends, F.greatest), lambda span, covered: F.when(
            (span["rank"] < len(KINDS)) | (span["end"] > covered), span
        )))

    return _with(spans, outside)


def _secret_spans(docs: DataFrame) -> Column:
    """All secrets of a row's text by start, then kind."""
    limits = [F.lit(k) for pair in discovery_limits(docs).items() for k in pair]
    text = F.coalesce("text", F.lit(""))
    base = [_matches(text, *rule, rank) for rank, rule in enumerate(KINDS.values())]
    if not limits:
        return F.sort_array(F.concat(*base))

    def is_secret(span: Column) -> Column:
        least = F.try_element_at(F.create_map(*limits), _length_class(span["value"]))
        return F.when(span["rank"] < len(KINDS), True).otherwise(
            F.coalesce(_chance(randomness(span["value"])) >= least, F.lit(False))
        )

    return F.filter(_outside_matches(F.sort_array(F.concat(*base, _candidates(text)))), is_secret)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: all spans by start, then kind.

    Args:
        docs: ``text`` and any other columns; a null or empty text has no secrets.

    Returns:
        The same rows with an array of ``start``, ``rank`` (of the kind), ``end``
        (exclusive) and ``value``, in code points.  A random string that reaches
        beyond the match of a pattern is reported whole beside it; one inside a
        match is not.  An own column ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", _secret_spans(docs))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a mask and ``n_chars`` counted anew.

    Secrets that overlap share one mask.  All other columns stay as they are.
    """
    taken = {name.lower() for name in docs.columns}
    spans = "secrets"
    while spans in taken:
        spans += "_"

    def mask(wide: Column) -> Column:
        """The text with its secrets masked, from its code points in four bytes each."""

        def cut(at: Column, end: Column) -> Column:
            # The blank in front keeps a byte order mark from being taken for one.
            piece = F.concat(F.lit(b"\0\0\0 "), F.substr(wide, 4 * at + 1, 4 * (end - at)))
            return F.substr(F.decode(piece, "UTF-32"), F.lit(2))

        # Text is kept from where all earlier secrets have ended.
        ended = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
        kept = F.zip_with(spans, F.concat(F.array(F.lit(0)), ended), lambda span, at: F.when(
            span["start"] >= at, cut(at, span["start"])
        ))
        rest = cut(F.array_max(F.transform(spans, lambda span: span["end"])), F.shiftright(F.length(wide), 2))
        return F.array_join(F.concat(F.array_compact(kept), F.array(rest)), MASK)

    masked = _with(F.encode("text", "UTF-32"), mask)
    done = docs.withColumn(spans, _secret_spans(docs)).withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    )
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all secrets in all documents."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*(F.lit(kind) for kind in [*KINDS, RANDOM]))

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
        )

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)),
        F.sha2(joined(F.filter("secrets", lambda s: s["rank"] < len(KINDS))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
