"""Reading landed JSON files.

Landed bodies are whole JSON documents, one per file, often indented; a document's root is a
list of records or a single object. ``read_json_documents`` reads them with ``multiLine`` (a
document may span lines) and ``FAILFAST`` (a truncated document or a scalar root is an error, not a
row of nulls): a list root gives one row per element, an object root one row, ``[]`` no row.
Multi-line documents cannot be split, so parallelism comes from the number of files.

``read_weekly_landing`` reads the archive layout ``<root>/raw/<dataset>/<year>/week_<w>.json``
and takes the season and week from each file's path (``_metadata.file_path``), so the partition
keys of that layout become columns and filters on them select files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Records of whole-file JSON documents under ``path`` (a file, folder or glob)."""
    reader = spark.read.option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


WEEKLY_FILE = r"/raw/([^/]+)/([0-9]+)/week_([0-9]+)\.json$"


def read_weekly_landing(
    spark: SparkSession, root: str, dataset: str, schema: T.StructType | str, years: list[int] | None = None
) -> DataFrame:
    """Records of one weekly dataset's landed files with ``season`` and ``week`` from the path.

    With ``years`` only those year folders are listed and read.
    """
    if years:
        pattern = os.path.join(root, "raw", dataset, "{" + ",".join(str(y) for y in years) + "}", "week_*.json")
    else:
        pattern = os.path.join(root, "raw", dataset, "*", "week_*.json")
    df = read_json_documents(spark, pattern, schema)
    path = F.col("_metadata.file_path")
    return df.select(
        "*",
        F.regexp_extract(path, WEEKLY_FILE, 2).cast("bigint").alias("landed_season"),
        F.regexp_extract(path, WEEKLY_FILE, 3).cast("bigint").alias("landed_week"),
    )
