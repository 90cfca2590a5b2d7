"""Which columns of a table determine which others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normspark.operators.partitioning import materialize


def column_dependencies(df: DataFrame) -> DataFrame:
    """One row per ordered pair of different columns: does the first determine the second?

    ``determinant_values`` counts the first column's distinct values and ``violating_values``
    those that occur with several values of the second. NULLs are neither counted nor seen as
    a contradiction. Each value stands as two independent 64-bit hashes, so long texts move
    as sixteen bytes. A value has several partners when the least and greatest hash differ,
    which aggregates before the shuffle however often the value occurs.
    """
    names = df.columns
    hashes = {f"{half}{i}": h for i, c in enumerate(names) for half, h in (
        ("a", F.when(F.col(c).isNotNull(), F.xxhash64(c))),
        ("b", F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(1), c))),
    )}
    rows = materialize(df.select(*[h.alias(name) for name, h in hashes.items()]))

    def from_determinant(i: int) -> DataFrame:
        others = [j for j in range(len(names)) if j != i]
        several = lambda j: (F.min(f"a{j}") < F.max(f"a{j}")) | (F.min(f"b{j}") < F.max(f"b{j}"))
        values = rows.where(f"a{i} is not null").groupBy(f"a{i}", f"b{i}").agg(*[several(j).alias(f"v{j}") for j in others])
        counts = values.agg(F.count("*").alias("n"), *[F.count_if(f"v{j}").alias(f"v{j}") for j in others])
        pairs = F.array(*[F.struct(F.lit(names[j]).alias("dependent"), F.col(f"v{j}").alias("violating_values")) for j in others])
        return counts.select(F.lit(names[i]).alias("determinant"), F.col("n").alias("determinant_values"), F.inline(pairs))

    found = reduce(DataFrame.unionByName, [from_determinant(i) for i in range(len(names))])
    return found.select(
        "determinant", "dependent", "determinant_values", "violating_values", (F.col("violating_values") == 0).alias("holds")
    )
