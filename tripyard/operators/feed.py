"""Parse, validate and fingerprint the lines of monthly trip files.

A monthly file binds its comma-separated fields by position to the
service's layout. A line is malformed when its field count differs from the
layout or a field does not hold a value of its column's type; a file with a
malformed line is rejected whole. Everything here is a column expression over
the raw line, so parsing, validation and hashing share one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import row_fingerprint
from tripyard.schemas import FeedLayout

# A field is quoted if a quote opens it and the matching one ends it; quotes
# inside are doubled. Any other quote is an ordinary character. The quantifiers
# never step back, so long fields need no deep recursion. Patterns end in \z, as $
# would also match before a last line-end character.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf"(?>{_QUOTED}(?=,|\z)|[^,]*+)"

# Value patterns per column type (unquoted text of a field).
_VALUE = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?",
}

# What nearly all fields look like, without quotes or exponents. As no quantifier
# ever steps back, a line is checked several times faster than with the full pattern.
_USUAL = {
    "int": r"(?:[+-]?+[0-9]++)?+",
    "double": r"(?:[+-]?+[0-9]++(?:[.][0-9]*+)?+)?+",
    "timestamp_ntz": r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6}+)?+)?+",
    "string": r'[^,"]*+',
}


def _field_pattern(kind: str) -> str:
    """Raw-field pattern: a value, optionally quoted, or empty, or ``""``."""
    if kind == "string":
        return _FIELD
    v = _VALUE[kind]
    return f'(?:{v}|"{v}"|"")?'


def line_pattern(kinds: list[str]) -> str:
    """One anchored pattern a well-formed line matches: field count and formats."""
    return "^" + ",".join(_field_pattern(k) for k in kinds) + r"\z"


def usual_line_pattern(kinds: list[str]) -> str:
    """A fast pattern that most well-formed lines match, and no other line."""
    return "^" + ",".join(_USUAL[k] for k in kinds) + r"\z"


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; commas inside a quoted field do not split."""
    return (F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
            .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))))


def _unquote(raw: Column) -> Column:
    """Text of a raw field of a line with quotes: empty is NULL, ``""`` is ''."""
    quoted = raw.rlike(rf"^{_QUOTED}\z")
    inner = F.regexp_replace(F.substr(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


def parse_feed_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Typed layout columns of each line, with its validation result.

    Adds the layout's columns, ``reason`` (NULL for a good line,
    ``field_count`` or ``bad_value``) and ``bad_column`` (the first column, in
    layout order, holding a bad value). Other input columns pass through.
    An empty field is NULL; ``""`` is the empty string in a text column and
    NULL elsewhere. A good line matches one anchored pattern (field count and
    value formats) and its whole numbers and timestamps convert; only bad
    lines pay for the per-field diagnosis.
    """
    kinds = [k for _, k in layout.columns]
    n = len(kinds)
    keep = [c for c in lines.columns if c != "line"]
    line = F.col("line")
    has_quote = F.instr(line, '"') > 0
    raw = split_fields(line)
    step1 = lines.select(
        *keep, line,
        F.when(has_quote, F.transform(raw, _unquote)).otherwise(raw).alias("_t"),
        has_quote.alias("_q"))

    def text(i: int) -> Column:
        t = F.get(F.col("_t"), i)
        return F.when(F.col("_q"), t).otherwise(F.nullif(t, F.lit("")))

    typed = []
    for i, (name, kind) in enumerate(layout.columns):
        value = text(i) if kind == "string" else F.nullif(F.get(F.col("_t"), i), F.lit("")).try_cast(kind)
        typed.append(value.alias(name))
    step2 = step1.select(*keep, "line", "_t", *typed)

    # Whole numbers and timestamps must also convert (range, calendar).
    unconverted = [F.col(name).isNull() & (F.coalesce(F.get(F.col("_t"), i), F.lit("")) != "")
                   for i, (name, kind) in enumerate(layout.columns)
                   if kind in ("int", "timestamp_ntz")]
    conv_bad = unconverted[0]
    for u in unconverted[1:]:
        conv_bad = conv_bad | u
    well_formed = F.col("line").rlike(usual_line_pattern(kinds)) | F.col("line").rlike(line_pattern(kinds))
    step3 = step2.withColumn("_good", well_formed & ~conv_bad)
    good = F.col("_good")

    # Diagnosis of a bad line: the first field, in layout order, that fails.
    checks = F.array(*[F.lit(k) for k in kinds])
    names = F.array(*[F.lit(c) for c, _ in layout.columns])

    def field_ok(t: Column, k: Column) -> Column:
        v = F.nullif(t, F.lit(""))
        fmt = (F.when(k == "int", v.rlike("^" + _VALUE["int"] + r"\z") & v.try_cast("int").isNotNull())
               .when(k == "double", v.rlike("^" + _VALUE["double"] + r"\z"))
               .when(k == "timestamp_ntz", v.rlike("^" + _VALUE["timestamp_ntz"] + r"\z")
                     & v.try_cast("timestamp_ntz").isNotNull())
               .otherwise(F.lit(True)))
        return v.isNull() | fmt

    flags = F.zip_with(F.col("_t"), checks, lambda t, k: ~field_ok(t, k))
    first_bad = F.array_position(flags, True)
    diagnosis = F.when(first_bad > 0, F.element_at(names, first_bad.cast("int")))
    count_ok = F.size(F.col("_t")) == n
    return step3.select(
        *keep, *[c for c, _ in layout.columns],
        F.when(good, F.lit(None).cast("string"))
        .when(~count_ok, F.lit("field_count"))
        .otherwise(F.lit("bad_value")).alias("reason"),
        F.when(good | ~count_ok, F.lit(None).cast("string"))
        .otherwise(diagnosis).alias("bad_column"),
    )


def with_fingerprint(df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Add ``unique_row_id``, the history fingerprint of each row."""
    return df.withColumn("unique_row_id", row_fingerprint(
        "VendorID", layout.pickup, layout.dropoff, "PULocationID", "DOLocationID",
        "fare_amount", "trip_distance"))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """One row per malformed line: filename, line_number, reason, bad_column."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("filename", "line_number", "reason", "bad_column"))


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file: data_lines, malformed_lines, first_malformed (line_number,
    reason and bad_column; NULL if none) and status (loaded or rejected)."""
    bad = F.col("reason").isNotNull()
    counts = parsed.groupBy("filename").agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(bad).alias("malformed_lines"))
    # the least of several columns needs sorted rows, so it is taken of the malformed ones alone
    first = parsed.where(bad).groupBy("filename").agg(F.min(F.struct("line_number", "reason", "bad_column")).alias("first_malformed"))
    return (counts.join(F.broadcast(first), "filename", "left")
            .withColumn("status", F.when(F.col("malformed_lines") == 0, F.lit("loaded"))
                        .otherwise(F.lit("rejected"))))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows of files without any malformed line.

    The rejected files are found with a per-file aggregate (one row per
    file, a size bounded by the number of files) that is broadcast back.
    """
    rejected = (parsed.where(F.col("reason").isNotNull())
                .select("filename").distinct())
    return parsed.join(F.broadcast(rejected), "filename", "left_anti")
