"""The call detail record (CDR) schema and conforming tables to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine record columns, in the field order of the '^'-delimited export files.
CDR_FIELDS: list[tuple[str, T.DataType]] = [
    ("imsi", T.StringType()),
    ("callEventStartTimeStamp", T.TimestampNTZType()),
    ("callEventDuration", T.LongType()),
    ("dataVolumeIncoming", T.LongType()),
    ("dataVolumeOutgoing", T.LongType()),
    ("chargeAmount", T.DecimalType(18, 4)),
    ("callingNumber", T.StringType()),
    ("locationArea", T.StringType()),
    ("cellId", T.StringType()),
]

CDR_COLUMNS: list[str] = [name for name, _ in CDR_FIELDS]

CDR_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CDR_FIELDS])

# Measures summarised per subscriber, with the prefix of their output columns.
MEASURES: list[tuple[str, str]] = [
    ("callEventDuration", "duration"),
    ("dataVolumeIncoming", "volume_in"),
    ("dataVolumeOutgoing", "volume_out"),
    ("chargeAmount", "charge"),
]

# Dimensions counted per subscriber, with the name of their distinct-count column.
DIMENSIONS: list[tuple[str, str]] = [
    ("callingNumber", "n_calling_numbers"),
    ("locationArea", "n_location_areas"),
    ("cellId", "n_cells"),
]

# Service types of a record, as the switches write them.
RECORD_TYPES: list[str] = ["MOC", "MTC", "SMS-MO", "SMS-MT", "GPRS"]


class MissingColumnError(ValueError):
    """Raised when a table lacks a column the CDR schema requires."""


def require_columns(df: DataFrame, names: list[str]) -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(
            "table lacks required column(s): " + ", ".join(missing)
        )


def conform(df: DataFrame, schema: T.StructType = CDR_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in its order, cast to its types.

    Other columns are dropped and values are not trimmed. A missing column raises
    :class:`MissingColumnError` naming it, instead of being filled with nulls.
    """
    require_columns(df, schema.fieldNames())
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
