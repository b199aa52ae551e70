"""Sinks: CSV exports for the ranked reports and Parquet tables for the rest.

Ranked reports (the ten largest deals, the fifteen best campaign days) are
handed to people as CSV: UTF-8 with a header, an empty field for NULL and
timestamps to the millisecond.  Their row order is part of the result, so the
export keeps it by writing a single ordered partition; the reports are small by
construction (they end in a limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}

#: For files that another system reads back: every character and microsecond as stored.
UPLOAD_OPTIONS = {
    **CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def export_csv(report: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write an ordered, limited report as one CSV file inside folder ``path``."""
    report.coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


# On read Spark turns both an empty field and a quoted empty field into NULL
# when nullValue is empty; quoted empties are read as this marker instead and
# turned back into empty strings.
_EMPTY_MARK = "\u0000empty\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read back a report written by :func:`export_csv` with its schema.

    NULL and the empty string stay apart; timestamps come back to the
    millisecond the export keeps.
    """
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by=()) -> None:
    """Write a result table as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
