"""Lossless reader for CSV exports.

Files are UTF-8 with a header row. Double-quoted fields may contain commas and line breaks. Quotes are escaped by
doubling, and backslashes are literal. An unquoted empty field is null, and ``""`` is an empty string.
"""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from crewledger.functions.columns import all_matching_labels
from crewledger.functions.text import null_if_empty

# A date with an optional time of up to microsecond precision, and no time zone.
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?\z"

_UNPARSED = "_unparsed"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Collection[str] = (),
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV records into the ``schema`` columns, plus ``problems`` and ``original`` for malformed records.

    ``problems`` lists the columns that fail to parse or are null and in ``required_cols``, and includes
    ``field_count`` if the record has too few or too many fields. ``original`` holds all fields as raw strings.
    A header mismatch fails the read. Records may span lines, so each file is read by a single task.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, _UNPARSED]]
    )
    raw_df = spark.read.csv(
        path,
        schema=string_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_end,
        escape='"',
        # With the default value, the parser drops NUL characters from fields that contain a quote.
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord=_UNPARSED,
        # Use a sentinel that never occurs in the data; otherwise Spark also reads quoted empty strings as null.
        nullValue=uuid4().hex,
    )
    original = col("original")
    error_conditions = {"field_count": original[_UNPARSED].isNotNull()} | {
        name: col(name).isNull()
        & (original[name].isNotNull() | (name in required_cols))
        for name in schema.names
    }
    return (
        raw_df.select(
            *[_parse_field(field).alias(field.name) for field in schema],
            struct("*").alias("original"),
        )
        .withColumn("problems", null_if_empty(all_matching_labels(error_conditions)))
        .select(
            *schema.names,
            "problems",
            when(col("problems").isNotNull(), original).alias("original"),
        )
    )


def mark_malformed(df: DataFrame, reason: str) -> DataFrame:
    """Add ``problems`` and ``original`` to well-formed records so they can be quarantined with malformed ones."""
    string_cols = [col(name).cast("string").alias(name) for name in df.columns]
    original = struct(*string_cols, lit(None).cast("string").alias(_UNPARSED))
    return df.withColumns({"problems": lit(reason), "original": original})


def _parse_field(field: StructField) -> Column:
    """Cast a field to its type, or null if invalid. A plain cast would drop extra decimal places and time zones."""
    raw_value = col(field.name)
    if isinstance(field.dataType, DecimalType):
        raw_value = when(
            raw_value.rlike(rf"\A[+-]?\d*(\.\d{{0,{field.dataType.scale}}}0*)?\z"),
            raw_value,
        )
    elif isinstance(field.dataType, TimestampNTZType):
        raw_value = when(raw_value.rlike(_TIME_PATTERN), raw_value)
    return raw_value.try_cast(field.dataType)
