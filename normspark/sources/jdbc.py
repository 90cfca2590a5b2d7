"""Load a staged table into a relational database over JDBC.

The rows are written in parallel into a loading table (recreated first, ``batchsize`` rows per
insert statement), and the loading table then replaces the target in one transaction, so a
failed load never leaves a partly filled target visible. Nested or JSON columns should be text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOADING_SUFFIX = "__loading"


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def load_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Replace ``table`` with the rows of ``df``: load a fresh loading table, then swap it in."""
    properties = dict(properties or {})
    loading = f"{table}{LOADING_SUFFIX}"
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", loading)
        .option("batchsize", str(batchsize))
        .options(**properties)
        .mode("overwrite")
        .save()
    )
    exists = df.sparkSession.read.format("jdbc").option("url", url).option(
        "query", f"SELECT 1 AS present FROM {table} WHERE 1 = 0"
    ).options(**properties)
    statements = []
    try:
        exists.load().schema
        statements.append(f"DROP TABLE {table}")
    except Exception:
        pass
    statements.append(f"RENAME TABLE {loading} TO {table}")
    _execute(df.sparkSession, url, properties, statements)


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
