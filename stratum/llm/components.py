"""Connected components of a graph that is larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.io import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge list ``a``, ``b``.

    Each round hangs every node's larger neighbours on its smallest one, then
    does the same for its smaller neighbours, until nothing changes; the number
    of rounds grows with the logarithm of the longest path. Rounds are written
    to the shared folder, so a lost executor repeats one round at most. No edges
    give no rows.
    """
    a, b = F.col("a"), F.col("b")
    pairs = materialize(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        mark = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before:
            break
        before = mark
        both = pairs.unionByName(pairs.select(b.alias("a"), a.alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        large = both.filter(b > a).join(nearest, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(b.alias("a"), F.col("least").alias("b"))
        links = small.unionByName(smallest.select("a", F.col("least").alias("b")))
        pairs = materialize(links.filter(a != b).distinct())
    roots = pairs.select(b.alias("node"), b.alias("component")).distinct()
    return pairs.select(a.alias("node"), b.alias("component")).unionByName(roots)
