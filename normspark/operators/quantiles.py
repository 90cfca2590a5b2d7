"""Exact quantiles of groups of any size, by narrowing down where they lie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normspark.operators.partitioning import materialize

# Each step cuts what is left of the range of values into this many parts.
PARTS_BITS = 16


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float], scale: int = 6) -> DataFrame:
    """Per group of ``keys``: the number of non-NULL ``values``, and a column per entry of ``shares``.

    ``value`` is a decimal with up to ``scale`` places and at most 18 digits. A share that
    falls between two values is interpolated linearly.

    Equal values of a group are counted first. Then each wanted place is narrowed to a part
    of the range, from 2**16 parts of the whole to 2**16 parts of the part before, until the
    part is one value. Only counts of parts are sorted, never a whole group; values that no
    wanted place can reach drop out after the first step. NULL keys form groups.
    """
    keys = list(keys)
    number = (F.col(value) * 10**scale).cast("bigint") + F.lit(1 << 62)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, number.alias("_number")).agg(F.count("*").alias("_n"))
    counted = materialize(counted.withColumn("_group", F.struct(*keys)))
    sizes = counted.groupBy("_group").agg(F.sum("_n").alias("values"))
    low = {name: F.floor((F.col("values") - 1) * share) for name, share in shares.items()}
    places = F.array_distinct(F.array(*[p for at in low.values() for p in (at, F.least(at + 1, F.col("values") - 1))]))
    # Wanted places, each with the part of the range it lies in (``_part``) and its place there (``_left``).
    wanted = sizes.select("_group", F.explode(places).alias("_place")).withColumns({"_left": F.col("_place"), "_part": F.lit(0).cast("bigint")})
    rest = counted.select("_group", "_number", "_n")
    for shift in range(64 - PARTS_BITS, -1, -PARTS_BITS):
        part = F.shiftrightunsigned("_number", shift)
        before = F.shiftrightunsigned("_number", shift + PARTS_BITS) if shift + PARTS_BITS < 64 else F.lit(0).cast("bigint")
        parts = rest.groupBy("_group", before.alias("_part"), part.alias("_next")).agg(F.sum("_n").alias("_n"))
        order = Window.partitionBy("_group", "_part").orderBy("_next")
        parts = parts.withColumn("_to", F.sum("_n").over(order)).withColumn("_from", F.col("_to") - F.col("_n"))
        met = parts.join(wanted, ["_group", "_part"]).where("_left >= _from and _left < _to")
        wanted = materialize(met.select("_group", "_place", (F.col("_left") - F.col("_from")).alias("_left"), F.col("_next").alias("_part")))
        rest = rest.join(wanted.select("_group", F.col("_part").alias("_in")).distinct(), "_group").where(part == F.col("_in")).drop("_in")
    found = wanted.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_place", "_part"))).alias("_found"))
    plain = lambda at: (F.col("_found")[at] - F.lit(1 << 62)).cast("double") / 10**scale
    quantiles = []
    for name, share in shares.items():
        at, beyond = low[name], (F.col("values") - 1) * share - low[name]
        quantiles.append((plain(at) + beyond * (plain(F.least(at + 1, F.col("values") - 1)) - plain(at))).alias(name))
    return sizes.join(found, "_group").select("_group.*", "values", *quantiles)
