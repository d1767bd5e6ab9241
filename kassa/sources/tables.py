"""Sinks and sources for written tables: Parquet folders, catalog tables and headed CSV.

Each run of a job writes its tables to folders of its own, and a table counts once it is complete. So
a later run, also over other data, never takes files away from a reader of an earlier one. Reading the
written table back also cuts the lineage of long plans.

A table that others look up by name is a catalog view of its newest version. Replacing it writes a new
version and then switches the view in one step.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import output_path

# Text that counts as a missing value in CSV exports, besides the empty text.
CSV_NULL_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Quotes inside text are doubled, and white space and line breaks in it are kept.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _new_version(spark: SparkSession, name: str) -> str:
    return output_path(spark, name, uuid.uuid4().hex)


def write_output(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new run of the named table below the session's output root and return it read back."""
    path = _new_version(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the named table by a new version and return it read back.

    Until the new version is complete, and if writing it fails, the name leads to the old one. Queries
    that have looked up the name before keep reading the version that they found. Slashes in the name,
    which sort tables into folders, become underscores in the catalog."""
    spark = df.sparkSession
    path = _new_version(spark, name)
    df.write.parquet(path)
    files = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{table_name(name)}` AS SELECT * FROM parquet.`{files}`")
    return spark.read.parquet(path)


def table_name(name: str) -> str:
    """The catalog name of a table written by :func:`replace_table`."""
    return name.replace("/", "_")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of a table written by :func:`replace_table`."""
    return spark.table(f"`{table_name(name)}`")


def superseded_versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of all complete versions of a table but the one its name leads to, oldest first.

    Nothing in the library removes them. Do so once no query reads them any more."""
    text = spark.sql(f"DESCRIBE EXTENDED `{table_name(name)}`").where("col_name = 'View Text'").first()["data_type"]
    return [folder for folder in complete_folders(spark, output_path(spark, name)) if folder.rsplit("/", 1)[1] not in text]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its address names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_version(spark: SparkSession, path: str) -> str:
    """A short name for what a folder holds now: it changes with the names, sizes and times of its files."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed, files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(target, True), []
    while listed.hasNext():
        file = listed.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]


def complete_folders(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """The folders below ``path`` that match a pattern and hold a completely written table, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return [status.getPath().getParent().toString() for status in sorted(found, key=lambda status: status.getModificationTime())]


def latest_output(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest complete run of the named table, or None if there is none."""
    found = complete_folders(spark, output_path(spark, name))
    return spark.read.parquet(found[-1]) if found else None


def write_json_lines(df: DataFrame, name: str) -> DataFrame:
    """Write a new run of a JSON-lines table (one JSON document per row) below the output root; read it back."""
    path = _new_version(df.sparkSession, name)
    df.select(F.to_json(F.struct("*")).alias("value")).write.text(path)
    return df.sparkSession.read.json(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a new headed CSV folder that :func:`csv_scan` reads back without loss.

    Values are written as Spark casts them to text, so times keep their microseconds. Null and the empty
    text look the same in the files."""
    text = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])
    text.write.options(**CSV_FORMAT, quoteAll=True).csv(path)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV as text columns named by the header; empty text and the null tokens become null.

    Text may hold line breaks, so a file is read by one task; keep exports in files of moderate size."""
    raw = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)
    missing = ("", *CSV_NULL_TOKENS)
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")).alias(c) for c in raw.columns])
