"""Type coercions of the loaders: guarded casts, timestamps, missing tokens."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import MISSING_TOKENS

_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def _decimal_text(c: Column) -> Column:
    """Text as an exact decimal, so that long IDs keep every digit; the text
    ``nan`` is NULL."""
    return F.when(F.lower(F.trim(c)) != "nan", c).cast("decimal(38,10)")


def _whole_number(df: DataFrame, name: str) -> Column:
    """The column as bigint; NaN gives NULL and a fraction fails the query."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
    if isinstance(dtype, T.StringType):
        c = _decimal_text(c)
    if isinstance(dtype, (*_FRACTIONAL, T.StringType)):
        lossy = c.isNotNull() & (c != F.floor(c))
        return (F.when(lossy, F.raise_error(F.concat(
            F.lit(f"lossy cast of {name} to a whole number: "), c.cast("string"))))
            .otherwise(c.cast("bigint"))).cast("bigint")
    return c.cast("bigint")


def lossy_cast_count(df: DataFrame, types: Mapping[str, str]) -> Column:
    """Expression counting rows with a fraction in a whole-number column."""
    checks = []
    for name, target in types.items():
        dtype = df.schema[name].dataType
        if target in ("bigint", "code") and isinstance(dtype, (*_FRACTIONAL, T.StringType)):
            c = F.col(name)
            if isinstance(dtype, T.StringType):
                c = _decimal_text(c)
            elif not isinstance(dtype, T.DecimalType):
                c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
            checks.append(c.isNotNull() & (c != F.floor(c)))
    if not checks:
        return F.lit(0).cast("bigint")
    any_bad = checks[0]
    for chk in checks[1:]:
        any_bad = any_bad | chk
    return F.count_if(F.coalesce(any_bad, F.lit(False)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by a name-to-type map, keeping NULLs and other columns.

    Types: ``bigint``, ``double``, ``string`` and ``code`` (the text of an
    integer code, ``'1'`` and never ``'1.0'``). NaN becomes NULL. A fraction
    in a ``bigint`` or ``code`` column fails the query rather than being
    truncated, and a mapped column missing from the frame is an error.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    exprs: dict[str, Column] = {}
    for name, target in types.items():
        dtype = df.schema[name].dataType
        c = F.col(name)
        if target == "bigint":
            exprs[name] = _whole_number(df, name)
        elif target == "code":
            exprs[name] = _whole_number(df, name).cast("string")
        elif target == "double":
            c = c.cast("double")
            exprs[name] = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        elif target == "string":
            if isinstance(dtype, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
            exprs[name] = c.cast("string")
        else:
            exprs[name] = c.cast(target)
    return df.withColumns(exprs)


def coerce_timestamps(df: DataFrame, cols: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Turn each listed column, where present, into ``timestamp_ntz``.

    Text that does not parse becomes NULL. Columns that already hold
    timestamps without time zone are left as they are; timestamps with a
    time zone keep their wall-clock value in the session time zone.
    """
    exprs = {}
    for name in cols:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.TimestampNTZType):
            continue
        if isinstance(dtype, T.StringType):
            if fmt is None:
                exprs[name] = c.try_cast("timestamp_ntz")
            else:
                exprs[name] = F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
        else:
            exprs[name] = c.try_cast("timestamp_ntz")
    return df.withColumns(exprs) if exprs else df


def null_missing_tokens(df: DataFrame, cols: Iterable[str] | None = None,
                        tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """NULL out text fields whose whole value is a missing-value token."""
    toks = list(tokens)
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and (cols is None or f.name in cols)]
    return df.withColumns({n: F.when(F.col(n).isin(toks), F.lit(None).cast("string"))
                           .otherwise(F.col(n)) for n in names})


_WHOLE = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def infer_text_types(df: DataFrame, as_text: Iterable[str] = ()) -> DataFrame:
    """Give text columns whose every non-NULL value is numeric a numeric type.

    Whole numbers become bigint and other plain decimals double, judged over
    the whole input in one aggregate pass. Anything else that a cast would take
    for a number, such as ``7D`` or ``Infinity``, is text.
    """
    kept = set(as_text)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in kept]
    if not text_cols:
        return df
    aggs = []
    for n in text_cols:
        c = F.col(n)
        aggs.append(F.count(c).alias(f"{n}__n"))
        aggs.append(F.count_if(c.rlike(_WHOLE) & F.trim(c).try_cast("bigint").isNotNull()).alias(f"{n}__i"))
        aggs.append(F.count_if(c.rlike(_DECIMAL)).alias(f"{n}__d"))
    stats = df.agg(*aggs).first()
    exprs = {}
    for n in text_cols:
        total, ints, dbls = stats[f"{n}__n"], stats[f"{n}__i"], stats[f"{n}__d"]
        if total == 0:
            continue
        if ints == total:
            exprs[n] = F.trim(F.col(n)).cast("bigint")
        elif dbls == total:
            exprs[n] = F.col(n).cast("double")
    return df.withColumns(exprs) if exprs else df
