"""Text forms of values and the row fingerprint built from them.

All functions return native ``Column`` expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hex(c: ColumnLike) -> Column:
    """MD5 of the UTF-8 text, as 32 lower-case hex digits."""
    return F.md5(_col(c).cast("string"))


def null_to_empty(c: ColumnLike) -> Column:
    """The value, or the empty string when it is NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def concat_text(*cols: ColumnLike) -> Column:
    """Concatenation with no separator, NULLs taken as empty text."""
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def timestamp_text(c: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus a fraction only when it is non-zero.

    The column must be ``timestamp_ntz``: its text is the wall-clock value
    and does not move with the session time zone.
    """
    return _col(c).cast("timestamp_ntz").cast("string")


def double_text(c: ColumnLike) -> Column:
    """A double as its shortest plain decimal text, without a trailing ``.0``.

    8.0 gives ``8``, 2.10 gives ``2.1``, 1e-4 gives ``0.0001`` and 1e7 gives
    ``10000000``. Spark prints doubles in their shortest round-trip digits,
    but in scientific notation (``d.dddE[-]x``) outside [1e-3, 1e7); those are
    rewritten by moving the decimal point. NaN and infinities keep their names.
    """
    s = _col(c).cast("double").cast("string")
    # common case: plain notation; drop the trailing ".0" Spark always prints
    plain = F.when(s.endswith(".0"), F.substr(s, F.lit(1), F.length(s) - 2)).otherwise(s)
    # rare case: scientific notation with one digit before the point
    digits = F.regexp_replace(F.regexp_replace(s, r"^-?([0-9])[.]([0-9]*)E.*$", "$1$2"), "0+$", "")
    point = F.substring_index(s, "E", -1).try_cast("int") + 1
    n = F.length(digits)
    body = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                F.substr(digits, point + 1))))
    sci = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), body)
    return F.when(F.instr(s, "E") > 0, sci).otherwise(plain)


def row_fingerprint(vendor: ColumnLike, pickup: ColumnLike, dropoff: ColumnLike,
                    pu_zone: ColumnLike, do_zone: ColumnLike, fare: ColumnLike,
                    distance: ColumnLike) -> Column:
    """``unique_row_id`` of a history row.

    MD5 of vendor, pickup time, drop-off time, pickup zone, drop-off zone,
    fare and distance, concatenated with no separator, NULL as empty text.
    Without separators, zones ``1``/``23`` and ``12``/``3`` collide, and rows
    that differ only in other columns (such as a corrected tip) share an ID:
    that is the identity the history keeps, so it is reproduced as it is.
    """
    return md5_hex(concat_text(
        _col(vendor).cast("string"),
        timestamp_text(pickup),
        timestamp_text(dropoff),
        _col(pu_zone).cast("string"),
        _col(do_zone).cast("string"),
        double_text(fare),
        double_text(distance),
    ))


def monthly_filename(service: ColumnLike, year: ColumnLike, month: ColumnLike) -> Column:
    """Monthly file name such as ``green_tripdata_2020-04.csv``."""
    return F.format_string("%s_tripdata_%04d-%02d.csv", _col(service),
                           _col(year).cast("int"), _col(month).cast("int"))


def file_month(filename: ColumnLike) -> Column:
    """The ``yyyy-MM`` carried by a monthly file name, NULL when absent."""
    m = F.regexp_extract(_col(filename), r"([0-9]{4}-[0-9]{2})", 1)
    return F.when(m == "", F.lit(None).cast("string")).otherwise(m)


def source_file_name(path: ColumnLike) -> Column:
    """Base name of a scanned file without a ``.gz`` suffix."""
    base = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"[.]gz$", "")


def file_order_key(filename: ColumnLike) -> Column:
    """A whole number ordering monthly files by the month in their name.

    ``yyyyMM`` in the high bits (files without a month sort last) and a hash
    of the name in the low 32 bits, so files of one month are still told
    apart. Being a number, it keeps ``min`` aggregates hash-based.
    """
    m = file_month(filename)
    month = F.coalesce(F.regexp_replace(m, "-", "").cast("bigint"), F.lit(999999).cast("bigint"))
    return month * F.lit(1 << 32) + F.xxhash64(_col(filename)).bitwiseAND(F.lit(0xFFFFFFFF))
