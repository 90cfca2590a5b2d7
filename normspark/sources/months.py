"""Tables kept by month, of which a change rewrites only the months it touches.

Each write is a generation: a folder with one subfolder per month that it holds, complete.
A month's current rows are those of the newest committed generation holding it, so months
that a write leaves out keep their files. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.sources.tables import child_folders, snapshots, write_table

FOLDER = "in_month"
# The month of rows without a date.
UNDATED = 0


def month_of(ts: Column) -> Column:
    """``yyyyMM`` of a timestamp as an integer; ``UNDATED`` without one."""
    return F.coalesce((F.year(ts) * 100 + F.month(ts)).cast("int"), F.lit(UNDATED))


def by_month(df: DataFrame, month: str = "month") -> DataFrame:
    """The same rows with each month's in a few partitions, so that few files are written."""
    return df.repartition(month, F.floor(F.rand(1) * 8))


def write_months(df: DataFrame, path: str, month: str = "month") -> None:
    """Replace every month that ``df`` has rows of by those rows, all at once.

    Bring the rows together ``by_month`` first, or many small files are written.
    """
    write_table(df.withColumn(FOLDER, F.col(month)), path, FOLDER)


def current_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the current rows of each month."""
    found = {}
    for generation in snapshots(spark, path):
        for name in child_folders(spark, generation):
            if name.startswith(f"{FOLDER}="):
                found[int(name.removeprefix(f"{FOLDER}="))] = f"{generation}/{name}"
    return found


def read_months(spark: SparkSession, path: str, months: Iterable[int] | None = None) -> DataFrame:
    """Current rows, read from the folders of ``months`` alone if given."""
    folders = current_folders(spark, path)
    wanted = [f for m, f in folders.items() if months is None or m in set(months)]
    if wanted:
        return spark.read.parquet(*wanted)
    return spark.read.parquet(snapshots(spark, path)[0]).drop(FOLDER).limit(0)
