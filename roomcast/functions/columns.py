"""Column expressions: projections that check names, label encoding, casts,
load stamps, stay length, request bodies, calendar checks and category text
normal forms.  All but the text normal form are built-in SQL expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.sources.schemas import KEY, TARGET

# The fixed label mapping: the cancellation status text and its class.
LABEL_MAPPING = {"Not_Canceled": 0, "Canceled": 1}


def require_columns(df: DataFrame, cols: list[str] | tuple[str, ...], what: str = "columns") -> None:
    """Fail before any job runs when ``df`` lacks one of ``cols``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} not in table: {missing}; table has {df.columns}")


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    require_columns(df, cols)
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove named columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    require_columns(df, cols)
    return df.drop(*cols)


def feature_label_split(df: DataFrame, label: str = TARGET, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Inputs and target as two projections that both keep the key, so they can be rejoined."""
    require_columns(df, [label, key])
    return df.drop(label), df.select(key, label)


def label_encode(col: str = TARGET, mapping: dict[str, int] | None = None) -> Column:
    """Map label text to its class; any other value (null included) raises an error."""
    mapping = mapping or LABEL_MAPPING
    expr = None
    for text, code in mapping.items():
        cond = F.col(col) == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    bad = F.raise_error(F.concat(F.lit("label not in mapping: "), F.coalesce(F.col(col), F.lit("<null>"))))
    return expr.otherwise(bad.cast("int")).cast("int")


def label_flag(col: str = TARGET) -> Column:
    """1 for 'Canceled', 0 for 'Not_Canceled', null otherwise (for rows already validated)."""
    return F.when(F.col(col) == "Canceled", F.lit(1)).when(F.col(col) == "Not_Canceled", F.lit(0)).cast("int")


def cast_columns(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Cast named columns to SQL types, keeping column order."""
    require_columns(df, list(casts))
    return df.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})


def stamp_load_time(df: DataFrame, at=None, col: str = "update_timestamp_utc") -> DataFrame:
    """Add the load time, one instant for the whole write (the job start by default)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(col, value)


def stay_length(week: str = "no_of_week_nights", weekend: str = "no_of_weekend_nights") -> Column:
    """Nights of a stay: week plus weekend nights, null if either is null."""
    return (F.col(week).cast("int") + F.col(weekend).cast("int")).cast("int")


def records_to_json(cols: list[str], envelope: str = "dataframe_records") -> Column:
    """A one-record request body ``{"dataframe_records": [record]}``; nulls written, never omitted."""
    record = F.struct(*[F.col(c) for c in cols])
    return F.to_json(F.struct(F.array(record).alias(envelope)), {"ignoreNullFields": "false"})


def is_real_date(year: str, month: str, day: str) -> Column:
    """True when (year, month, day) is a Gregorian calendar date."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    leap = ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))
    days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
    )
    return m.between(1, 12) & d.between(F.lit(1), days)


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower()


@F.pandas_udf(T.StringType())
def category_normal_form(values: pd.Series) -> pd.Series:
    """NFKC normal form, Unicode white space trimmed, lower case.

    Spark SQL has no Unicode normalisation, so this runs as an Arrow-batched pandas UDF;
    callers apply it to distinct values only.
    """
    return values.map(_normal_form, na_action="ignore")


def utc_hour(instant: str | Column) -> Column:
    """Start of the UTC hour of an instant, whatever the session's time zone."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_day(instant: str | Column) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    micros = F.unix_micros(instant)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(86_400_000_000))) / 86_400_000_000).cast("int"))
