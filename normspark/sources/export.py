"""Model tables as files that a relational database loads in bulk.

An export is a folder with one folder of CSV files per table, the table definitions
(``definitions``) and the list of tables in loading order with their row counts (``tables``).
Every export is a new snapshot beside the earlier ones. It counts once all its parts are
written, so readers see an export whole or not at all.

CSV files are UTF-8 with a header. NULL is an empty field, an empty text a quoted one. Text
is quoted where needed, with inner quotes doubled.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from normspark.sources.csv import CSV_OPTIONS
from normspark.sources.tables import SNAPSHOT_PREFIX, current_location

# Tables with their primary keys, parents before children.
PRIMARY_KEYS = {"companies": "company_id", "locations": "location_id", "skills": "skill_id", "jobs": "job_id", "job_skills": "id"}
# Columns of each table that refer to another table's primary key.
FOREIGN_KEYS = {
    "jobs": {"company_id": "companies", "location_id": "locations"},
    "job_skills": {"job_id": "jobs", "skill_id": "skills"},
}
SQL_TYPES = {"string": "text", "timestamp_ntz": "timestamp", "int": "integer", "double": "double precision"}
EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_definition(name: str, schema: StructType) -> str:
    """The ``CREATE TABLE`` statement of one table, keys included."""
    lines = []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        lines.append(f"{field.name} {SQL_TYPES.get(kind, kind.replace('decimal', 'numeric'))}")
    lines.append(f"PRIMARY KEY ({PRIMARY_KEYS[name]})")
    for column, parent in FOREIGN_KEYS.get(name, {}).items():
        lines.append(f"FOREIGN KEY ({column}) REFERENCES {parent} ({PRIMARY_KEYS[parent]})")
    return f"CREATE TABLE {name} (\n  " + ",\n  ".join(lines) + "\n);"


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write the model ``tables`` as a new export below ``path``; returns its folder.

    Row counts are those of the written files.
    """
    folder = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    counts = []
    for place, name in enumerate(PRIMARY_KEYS):
        # Times and numbers in the form that databases read.
        rows = tables[name].select(*[F.col(c).cast("string").alias(c) for c in tables[name].columns])
        rows.write.options(**EXPORT_OPTIONS).csv(f"{folder}/{name}")
        counts.append((place + 1, name, _read_text(spark, f"{folder}/{name}").count()))
    listed = spark.createDataFrame(counts, "loading_order int, table_name string, row_count bigint")
    listed.coalesce(1).write.options(**EXPORT_OPTIONS).csv(f"{folder}/tables")
    statements = [(table_definition(name, tables[name].schema),) for name in PRIMARY_KEYS]
    spark.createDataFrame(statements, "statement string").coalesce(1).write.text(f"{folder}/definitions")
    # Nothing but the commit marker: from here on the export counts.
    spark.createDataFrame([], "done string").write.mode("append").text(folder)
    return folder


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    # The reader puts ``nullValue`` in place of an empty field and turns that text into NULL. As
    # an empty text it would swallow quoted ones too; databases allow no text with U+0000.
    return spark.read.options(**{**EXPORT_OPTIONS, "nullValue": "\0"}).csv(folder)


def read_exported(spark: SparkSession, path: str, name: str, schema: StructType) -> DataFrame:
    """A table of the newest export below ``path``, with the types of ``schema``."""
    rows = _read_text(spark, f"{current_location(spark, path)}/{name}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
