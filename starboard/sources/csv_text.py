"""Parsing raw CSV review exports held as one text per file.

The exports arrive as whole file texts.  Records are cut out of each text
with one regular expression that understands quoting (a quoted field may
hold commas, line breaks and doubled quotes), so a multi-line record stays
intact, and the same pattern splits each record into fields.  Both are
built-in expressions: a file is parsed inside the task that reads it, with
no shuffle and no Python.

Rules: a leading byte-order mark is ignored; the first record is the
header; empty lines and lines equal to the header are skipped; a record
must have exactly as many fields as the header, others are set aside with
a reason; an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.schema import REVIEW_COLUMNS

# A quoted field: quotes around any text in which a quote appears doubled.  Written as
# "unrolled" loops of character classes so that long fields need no deep backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Plain text up to the next comma or record end; only \n and \r\n end a record.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf"(?:{_QUOTED}{_PLAIN}|{_PLAIN})"
# A record: fields separated by commas, ending before a line break outside quotes.
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"

_BOM = "\ufeff"

_INT_TEXT = r"^[+-]?[0-9]+$"
_WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"

# Typed columns of a parsed export; everything else stays text.
_BIGINT_COLUMNS = {"product_parent"}
_INT_COLUMNS = {"helpful_votes", "total_votes"}


def _without_bom(text: Column) -> Column:
    return F.when(text.startswith(_BOM), F.substr(text, F.lit(2))).otherwise(text)


def _fields(record: Column) -> Column:
    """The fields of a record, each still with its quotes and a comma before it."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"), F.lit(0))


def field_count(record: Column) -> Column:
    """Number of fields of a record."""
    return F.size(_fields(record))


def file_records(files: DataFrame) -> DataFrame:
    """(file_name, record_no, header, record, fields): one row per non-empty record.

    ``record_no`` counts from 0 (the header).  ``fields`` is the record's field count.
    """
    text = _without_bom(F.col("file_text"))
    # Project the record array once; the header and the exploded records both read it.
    split = files.select(
        "file_name",
        F.filter(
            F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), lambda r: r != F.lit("")
        ).alias("_records"),
    )
    exploded = split.select(
        "file_name",
        F.element_at("_records", 1).alias("header"),
        F.posexplode("_records").alias("record_no", "record"),
    )
    return exploded.withColumn("fields", field_count(F.col("record")))


def _split(record: Column) -> Column:
    """Values of a record's fields; an empty one is null."""

    def value(field: Column) -> Column:
        text = F.substr(field, F.lit(2))
        inner = F.regexp_replace(text, rf"(?s)^({_QUOTED})(.*)$", "$1")
        rest = F.substr(text, F.length(inner) + 1)
        unquoted = F.replace(
            F.substr(inner, F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"')
        )
        quoted = text.rlike(rf"^{_QUOTED}")
        return F.nullif(F.when(quoted, F.concat(unquoted, rest)).otherwise(text), F.lit(""))

    return F.transform(_fields(record), value)


def _typed(name: str, text: Column) -> Column:
    if name in _BIGINT_COLUMNS:
        return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))
    if name in _INT_COLUMNS:
        return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    if name == "star_rating":
        return F.when(
            text.rlike(_WHOLE_NUMBER_TEXT),
            F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("int"),
        )
    return text


def parse_review_files(files: DataFrame, columns: list[str] = REVIEW_COLUMNS):
    """Split raw exports into (good records as typed rows, set-aside records with reasons)."""
    width = len(columns)
    records = file_records(files).where(
        (F.col("record_no") > 0) & (F.col("record") != F.col("header"))
    )
    good = records.where(F.col("fields") == width)
    bad = records.where(F.col("fields") != width).select(
        "file_name",
        "record_no",
        "record",
        F.format_string("field_count:%d", F.col("fields")).alias("reason"),
    )
    named = good.select(
        "file_name",
        _split(F.col("record")).alias("_values"),
        _split(F.col("header")).alias("_names"),
    )
    out = [F.col("file_name")]
    for name in columns:
        value = F.element_at(
            F.col("_values"), F.array_position(F.col("_names"), F.lit(name)).cast("int")
        )
        value = F.when(F.array_contains(F.col("_names"), F.lit(name)), value)
        out.append(_typed(name, value).alias(name))
    return named.select(*out), bad


def file_report(files: DataFrame, width: int = len(REVIEW_COLUMNS)) -> DataFrame:
    """Per file: records, good and malformed records, repeated headers, BOM and CRLF flags."""
    records = file_records(files).where(F.col("record_no") > 0)
    per_file = records.groupBy("file_name").agg(
        F.count_if(F.col("record") != F.col("header")).alias("records"),
        F.count_if((F.col("record") != F.col("header")) & (F.col("fields") == width)).alias("good"),
        F.count_if((F.col("record") != F.col("header")) & (F.col("fields") != width)).alias(
            "malformed"
        ),
        F.count_if(F.col("record") == F.col("header")).cast("int").alias("header_repeats"),
    )
    flags = files.select(
        "file_name",
        F.col("file_text").startswith(_BOM).alias("has_bom"),
        F.coalesce(
            F.regexp_extract(F.col("file_text"), r"^[^\n]*\n", 0).endswith("\r\n"), F.lit(False)
        ).alias("crlf"),
    )
    report = flags.join(per_file, "file_name", "left")
    return report.select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
        F.coalesce("header_repeats", F.lit(0)).cast("int").alias("header_repeats"),
        "has_bom",
        "crlf",
    )
