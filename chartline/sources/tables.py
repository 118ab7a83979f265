"""Table scans with the checks the jobs need before they touch any row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnError(ValueError):
    """A required column is absent from the table schema."""


class EmptyInputError(ValueError):
    """The table holds no rows."""


def is_schema(folder: str) -> bool:
    """Whether this names a catalog schema, such as ``clinical`` or ``main.clinical``; a folder has a ``/``."""
    return "/" not in folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a catalog schema, or of a folder.

    In a folder it is ``<folder>/<name>.parquet`` (a file or a folder of parts) together with
    any ``<folder>/<name>-<part>.parquet`` files delivered later.
    """
    if is_schema(folder):
        return spark.table(f"{folder}.{name}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail, naming the column, when a required column is missing. Names compare exactly."""
    present = set(df.columns)
    for column in required:
        if column not in present:
            raise MissingColumnError(f"{table}: required column '{column}' is missing")
    return df


def scan_table(
    spark: SparkSession,
    source: str | DataFrame,
    required: Iterable[str] = (),
    fail_on_empty: bool = False,
    table: str = "table",
) -> DataFrame:
    """Read a whole table (a catalog name, a Parquet path or a DataFrame) and check it.

    The schema check happens while the plan is built, before any data is read. The
    emptiness check, when asked for, costs one ``isEmpty`` probe that stops at the first row.
    """
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    require_columns(df, required, table)
    if fail_on_empty and df.isEmpty():
        raise EmptyInputError(f"{table}: input has no rows")
    return df
