"""Tables stored by key, so that joins on that key need no shuffle."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

# Both sides of a join need the same number.
BUCKETS = 64


def store_by_key(df: DataFrame, folder: str, name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` into ``buckets`` by the hash of ``key``, sorted by it, and return the stored rows.

    The table is registered in the session's catalog under a name of its own, which keeps
    what Spark needs to know to use the buckets. One task writes each bucket.
    """
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", os.path.join(folder, table)).saveAsTable(table)
    return df.sparkSession.table(table)
