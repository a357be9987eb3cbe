"""Mixing sources to target weights when documents may belong to several of them.

Documents with the same set of sources are one supply, and each source has a
quota of words. A min-cost flow sends words from supplies to quotas, where each
further use of a supply costs more than the one before it, so nothing is
repeated while fresh words are left. The flow runs on a row for each set of
sources; Spark then selects documents in an order drawn from a seed, and the
one at which a quota ends is taken in part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.sources.io import materialize, read_table

#: Documents of one set of sources are put in order in so many parts.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"
Source = str | None


def by_code_point(sources: Sequence[Source]) -> list[Source]:
    """Sources in the order of their code points, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def share_out(total: float, sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Targets that share a total by weight, none above ``most`` times its size.

    What a full source can't take is shared among the others by their weights.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        weight = sum(weights[k] for k in sorted(open_))
        full = [k for k in sorted(open_) if left * weights[k] / weight >= most * sizes[k]]
        for k in full or sorted(open_):
            targets[k] = float(most * sizes[k]) if full else left * weights[k] / weight
        if not full:
            break
        open_ -= set(full)
        left -= sum(targets[k] for k in full)
    return targets


def route(supplies: dict[tuple[Source, ...], int], quotas: dict[Source, int], repeats: int) -> dict[tuple[tuple[Source, ...], Source], int]:
    """Words that go from each set of sources to each source, at the least cost of repetition.

    Only the use of a supply costs anything, and each further use costs more. The
    cheapest flow is therefore found in rounds: each offers every supply once more
    and adds ways to the quotas until none is left.
    """
    flow: dict[tuple[tuple[Source, ...], Source], int] = {}
    senders: dict[Source, dict[tuple[Source, ...], None]] = {s: {} for s in quotas}  # whose words a source has had
    offered, wanted = dict.fromkeys(supplies, 0), dict(quotas)

    def way_to_quota(supply: tuple[Source, ...]) -> list[tuple[tuple[Source, ...], Source]] | None:
        """Shortest chain of (supply, source) by which one more word finds room; sources on it pass earlier words on."""
        came: dict[Source, tuple[tuple[Source, ...], Source]] = {}
        queue, met = deque([(supply, None)]), {supply}
        while queue:
            at, through = queue.popleft()
            for source in at:
                if source in came or source not in wanted:
                    continue
                came[source] = (at, through)
                if wanted[source] > 0:
                    chain, step = [], source
                    while True:
                        giver, earlier = came[step]
                        chain.append((giver, step))
                        if giver == supply:
                            return chain[::-1]
                        step = earlier
                for other in senders[source]:
                    if other not in met and flow[other, source] > 0:
                        met.add(other)
                        queue.append((other, source))
        return None

    for _ in range(repeats):
        for supply, size in supplies.items():
            offered[supply] += size
            while offered[supply] and (chain := way_to_quota(supply)):
                passed = [flow[chain[k + 1][0], chain[k][1]] for k in range(len(chain) - 1)]
                amount = min(offered[supply], wanted[chain[-1][1]], *passed)
                for k, (giver, source) in enumerate(chain):
                    flow[giver, source] = flow.get((giver, source), 0) + amount
                    senders[source][giver] = None
                    if k:
                        flow[giver, chain[k - 1][1]] -= amount
                offered[supply] -= amount
                wanted[chain[-1][1]] -= amount
    return {k: v for k, v in flow.items() if v}


def mix_sources(documents: DataFrame, quotas: dict[Source, int], repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document go to each source's share of the mix.

    ``documents`` has ``doc_id``, ``size`` (words) and ``sources`` (an array; the
    document counts for any one of them, and null is a source like others). The
    result has these columns, ``taken`` and ``shares``: pairs of a source and
    the words taken for it. No document is used more than ``repeats`` times. A
    quota is met to the word unless its sources hold too little. Documents
    without words or sources, or whose sources have no quota, give nothing. The
    order of documents depends on seed, id and size alone; repeated rows are
    separate documents. An empty table gives an empty result; other columns
    are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))).alias("sources"),
    )
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("part", F.pmod("place", F.lit(PARTS)))
    sizes = materialize(rows.groupBy("sources", "part").agg(F.sum("size").alias("words")))
    supplies = sizes.groupBy("sources").agg(F.sum("words").alias("words")).filter("words > 0").collect()  # a row for each set of sources
    supplies = {tuple(r.sources): r.words for r in sorted(supplies, key=lambda r: [(s is None, s or "") for s in r.sources])}
    plan: dict[tuple[Source, ...], list[tuple[Source, int, int]]] = {}
    for (supply, source), words in route(supplies, quotas, repeats).items():
        start = plan[supply][-1][2] if supply in plan else 0
        plan.setdefault(supply, []).append((source, start, start + words))
    planned = spark.createDataFrame(
        [([*supply], supplies[supply], parts) for supply, parts in plan.items()],
        "sources array<string>, supply long, plan array<struct<source string, low long, high long>>",
    )
    earlier = Window.partitionBy("sources").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("sources", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).join(planned, "sources", "left")
    within = Window.partitionBy("sources", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(within)).join(before, ["sources", "part"])
    uses = F.sequence(F.lit(0), F.lit(repeats - 1))

    def overlap(use, low, high):
        """Words of the document's n-th use that lie between two places."""
        end = use * F.col("supply") + F.col("before") + F.col("end")
        return F.greatest(F.lit(0), F.least(end, high) - F.greatest(end - F.col("size"), low))

    shares = F.transform(
        F.coalesce("plan", F.array().cast("array<struct<source string, low long, high long>>")),
        lambda p: F.struct(p.source.alias("source"), F.aggregate(uses, F.lit(0).cast("long"), lambda n, use: n + overlap(use, p.low, p.high)).alias("words")),
    )
    mixed = placed.withColumn("shares", F.filter(shares, lambda s: s.words > 0))
    taken = F.aggregate("shares", F.lit(0).cast("long"), lambda n, s: n + s.words)
    return mixed.select("doc_id", "size", "sources", taken.alias("taken"), "shares")


def mixed_documents(spark: SparkSession, data_dir: str, share: float = 1.5, most: int = 2) -> DataFrame:
    """All ``documents`` mixed to one and a half times their words, with sources weighing 3, 1 and 2 in turn."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"), F.array("source").alias("sources"))
    counted = materialize(counted)
    sizes = {r.source: r.words for r in counted.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("words")).collect()}
    order = by_code_point([*sizes])
    weights = [(3, 1, 2)[k % 3] for k in range(len(order))]
    targets = share_out(share * sum(sizes.values()), [sizes[s] for s in order], weights, most)
    quotas = {s: round(t) for s, t in zip(order, targets)}
    known = spark.createDataFrame([([s], sizes[s], t) for s, t in zip(order, targets)], "sources array<string>, source_size long, target double")
    mixed = mix_sources(counted, quotas, most)
    return mixed.join(known, "sources").select("doc_id", "size", "source_size", "target", "taken")
