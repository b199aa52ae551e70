"""Readers for the raw marketing tables.

Each table lives in ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Readers always apply the declared schema, so no job depends on schema
inference, and they check the stored schema first so that a renamed column or
a changed type fails loudly at load time instead of producing silent nulls.
Only the Parquet footers are read for the check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.sources.schemas import EXTRA_SCHEMAS, TABLE_SCHEMAS

# Stored types accepted in place of the declared one; the reader casts them.
_ACCEPTED_ALTERNATIVES = {
    ("vk_ads", "campaign_date"): (T.DateType(), T.TimestampType()),
    ("ya_ads", "campaign_date"): (T.DateType(), T.TimestampType()),
}


_DECLARED = {**TABLE_SCHEMAS, **EXTRA_SCHEMAS}


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def check_schema(spark: SparkSession, folder: str, name: str) -> dict[str, T.DataType]:
    """Compare the stored schema of ``name`` with the declared one.

    Returns the casts needed for accepted alternative types and raises
    :class:`SchemaMismatch` listing every missing column or wrong type.
    Extra stored columns are allowed: no job reads them.
    """
    declared = _DECLARED[name]
    stored = {f.name: f.dataType for f in _stored_schema(spark, table_path(folder, name)).fields}
    problems = []
    casts: dict[str, T.DataType] = {}
    for field in declared.fields:
        actual = stored.get(field.name)
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif actual != field.dataType:
            if actual in _ACCEPTED_ALTERNATIVES.get((name, field.name), ()):
                casts[field.name] = actual
            else:
                problems.append(
                    f"{field.name} is {actual.simpleString()}, "
                    f"expected {field.dataType.simpleString()}"
                )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return casts


def read_table(spark: SparkSession, folder: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema."""
    declared = _DECLARED[name]
    casts = check_schema(spark, folder, name) if check else {}
    read_schema = T.StructType(
        [T.StructField(f.name, casts.get(f.name, f.dataType), True) for f in declared.fields]
    )
    df = spark.read.schema(read_schema).parquet(table_path(folder, name))
    if casts:
        df = df.select(
            *[
                F.col(f.name).cast(f.dataType).alias(f.name) if f.name in casts else F.col(f.name)
                for f in declared.fields
            ]
        )
    return df


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sessions")


def read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def read_vk_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vk_ads")


def read_ya_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ya_ads")


@dataclass(frozen=True)
class MarketingTables:
    """The raw inputs of the reports, as lazily read DataFrames."""

    sessions: DataFrame
    leads: DataFrame
    vk_ads: DataFrame
    ya_ads: DataFrame
    spend_plan: DataFrame
    lead_closings: DataFrame


def load_tables(spark: SparkSession, folder: str, *names: str) -> MarketingTables:
    """Read the named tables (by default those that most reports need); the others stay ``None``."""
    wanted = names or tuple(TABLE_SCHEMAS)
    frames = {n: (read_table(spark, folder, n) if n in wanted else None) for n in _DECLARED}
    return MarketingTables(**frames)
