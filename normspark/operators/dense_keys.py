"""Dense integer keys 1..n in the order of a hexadecimal hash column, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_keys(df: DataFrame, hex_col: str, key_col: str, prefix_len: int = 3) -> DataFrame:
    """Add ``key_col`` = the row's position 1..n when rows are ordered by ``hex_col`` ascending.

    ``hex_col`` must be unique and hexadecimal (an MD5 id). Rows are numbered within buckets
    named by the first ``prefix_len`` digits, which spreads the work over up to
    ``16 ** prefix_len`` tasks instead of one, and each bucket's offset is the number of rows in
    earlier buckets. The offsets table has at most ``16 ** prefix_len`` rows, so broadcasting
    it is safe at any data size. Keys change when rows are added, so rebuild dependants with it.
    """
    bucket = F.substring(F.col(hex_col), 1, prefix_len)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(hex_col))
    numbered = with_bucket.withColumn("_pos", position)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_bucket", "_pos", "_offset")
    )
