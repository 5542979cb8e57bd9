"""Scalar column functions.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so
that whole-stage code generation keeps it in compiled JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import WALL_CLOCK_FORMAT, WALL_CLOCK_REGEX

# Marker hashed in place of a NULL key part, so NULL and '' differ.
_NULL_KEY_PART = "_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """A deterministic string key: md5 of the parts' text joined by ``-``.

    Callers pass times formatted to the second, so the key depends on the
    wall-clock second only; NULL parts hash as a fixed marker.
    """
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(F.coalesce(col.cast("string"), F.lit(_NULL_KEY_PART)))
    return F.md5(F.concat_ws("-", *parts))


def replace_text(c: str | Column, old: str, new: str) -> Column:
    """Literal, case-sensitive substring replacement."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def date_of(c: str | Column) -> Column:
    """Calendar date of a timestamp's wall-clock value."""
    return F.to_date(_col(c))


def year_of(c: str | Column) -> Column:
    return F.year(_col(c))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``; may be negative."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def round_half_up(c: str | Column, divisor: int, scale: int) -> Column:
    """``c / divisor`` rounded half up to ``scale`` places, in exact decimals.

    Integer seconds divided by 3600 never fall within 1e-6 of a rounding
    tie unless they are one, so the decimal quotient rounds exactly.
    """
    q = _col(c).cast("decimal(38,0)") / F.lit(divisor).cast("decimal(38,0)")
    return F.round(q, scale).cast("double")


def round_hours(seconds: str | Column) -> Column:
    """Seconds as hours, rounded half up to two places."""
    return round_half_up(seconds, 3600, 2)


def parse_timestamp(c: str | Column) -> Column:
    """Parse text of the exact form ``yyyy-MM-dd HH:mm:ss``; anything else is NULL.

    The regular expression rejects ``T`` separators, zone suffixes, fractions
    and short fields; ``try_to_timestamp`` rejects impossible dates. The text
    is read as a UTC wall-clock time (the session zone every job pins).
    """
    col = _col(c)
    return F.when(col.rlike(WALL_CLOCK_REGEX),
                  F.try_to_timestamp(col, F.lit(WALL_CLOCK_FORMAT)))


def format_timestamp(c: str | Column) -> Column:
    """A timestamp as wire text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), WALL_CLOCK_FORMAT)


def period_labels(c: str | Column) -> tuple[Column, Column]:
    """``yyyy`` and zero-padded ``MM`` labels of a timestamp."""
    col = _col(c)
    return F.date_format(col, "yyyy"), F.date_format(col, "MM")


def file_period(file_name: str | Column) -> tuple[Column, Column]:
    """Year and month parsed from a monthly file name such as ``x_2024-03.parquet``."""
    col = _col(file_name)
    year = F.regexp_extract(col, r"(\d{4})-(\d{2})\.", 1)
    month = F.regexp_extract(col, r"(\d{4})-(\d{2})\.", 2)
    return (
        F.when(year != "", year.cast("int")).alias("year"),
        F.when(month != "", month.cast("int")).alias("month"),
    )


def parse_integer_text(c: str | Column) -> Column:
    """Integer text, or integer text followed by ``.0``, as a long; else NULL."""
    col = _col(c)
    digits = F.regexp_extract(col, r"^(-?[0-9]+)(\.0)?$", 1)
    return F.when(col.rlike(r"^-?[0-9]+(\.0)?$"), digits.try_cast("bigint"))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns (or in ``cols``)."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (cols or floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in targets})


def encode_json(df: DataFrame) -> Column:
    """Each row as a JSON object, NULL fields written out as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})


def is_json_object(c: str | Column) -> Column:
    """True when the text is a well-formed JSON object (not an array or scalar)."""
    return F.json_object_keys(_col(c)).isNotNull()


def parse_objects(c: str | Column, schema: T.StructType) -> Column:
    """The JSON objects a text holds, as an array; NULL for malformed text.

    The text is read as the content of an array, so anything after the first
    object is either an error or a further element. Single quotes and bare NaN
    are malformed. Text fields are read as variants, which keep their kind.
    """
    fields = [T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
              for f in schema.fields]
    return F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(T.StructType(fields)),
                       {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def single_object(objects: Column, schema: T.StructType) -> Column:
    """The typed fields of a parsed text that holds exactly one object, else
    NULL. A field of the wrong kind is NULL."""
    first = F.get(objects, F.lit(0))

    def field(f: T.StructField) -> Column:
        value = first[f.name]
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return value.alias(f.name)
    return F.when((F.size(objects) == 1) & first.isNotNull(), F.struct(*map(field, schema.fields)))


def decode_json(c: str | Column, schema: T.StructType) -> Column:
    """Typed fields of a text that is exactly one JSON object, else NULL; a
    field of the wrong kind is NULL. Names are matched case-sensitively."""
    return single_object(parse_objects(c, schema), schema)
