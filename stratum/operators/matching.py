"""Groups compared with people of the same background, with errors by leaving out one area at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import profile
from ..sources.io import materialize

Z_95 = 1.96


def matched_gaps(df: DataFrame, group: str, groups: Sequence[str], base: str, score: str, background: Sequence[str], cluster: str) -> DataFrame:
    """How far each group's mean score lies above that of ``base``, before and after matching on the background.

    A row is matched if ``base`` has rows of the same background; its score is
    then compared with their mean. The standard error is a jackknife over
    clusters. Leaving out a cluster changes only the backgrounds it has rows in,
    so the work grows with the number of such pairs, not with clusters times
    rows. Figures without rows are NULL. ``score`` must not be null.
    """
    levels = [base, *(g for g in groups if g != base)]
    here = [F.col(group) == g for g in levels]
    sums = [F.count_if(h).alias(f"n{i}") for i, h in enumerate(here)] + [F.coalesce(F.sum(F.when(h, F.col(score))), F.lit(0.0)).alias(f"s{i}") for i, h in enumerate(here)]
    areas = materialize(df.groupBy(profile(background).alias("background"), F.col(cluster).alias("cluster")).agg(*sums))
    counted = [f"{c}{i}" for c in "ns" for i in range(len(levels))]
    whole = areas.groupBy("background").agg(*(F.sum(c).alias(f"all_{c}") for c in counted))

    def matched(i: int, value) -> tuple[Column, Column]:
        """Matched rows of a group in a background, and the sum of their distances from the base's mean."""
        n, total, n_base, total_base = (value(c) for c in (f"n{i}", f"s{i}", "n0", "s0"))
        return F.when(n_base > 0, n).otherwise(0), F.when(n_base > 0, total - n * F.try_divide(total_base, n_base)).otherwise(0.0)

    before = {i: matched(i, lambda c: F.col(f"all_{c}")) for i in range(1, len(levels))}
    after = {i: matched(i, lambda c: F.col(f"all_{c}") - F.col(c)) for i in range(1, len(levels))}
    totals = whole.select(
        "all_n0", "all_s0",
        F.inline(F.array(*(F.struct(F.lit(levels[i]).alias(group), F.col(f"all_n{i}").alias("n"), F.col(f"all_s{i}").alias("s"), m.alias("m"), d.alias("d")) for i, (m, d) in before.items()))),
    ).groupBy(group).agg(*(F.sum(c).alias(c) for c in ("n", "s", "m", "d", "all_n0", "all_s0"))).where("n > 0")
    totals = totals.withColumn("gap", F.try_divide("d", "m"))

    changes = areas.join(whole, "background").select(
        "cluster",
        F.inline(F.array(*(F.struct(F.lit(levels[i]).alias(group), (after[i][0] - before[i][0]).alias("dm"), (after[i][1] - before[i][1]).alias("dd")) for i in before))),
    ).groupBy("cluster", group).agg(F.sum("dm").alias("dm"), F.sum("dd").alias("dd"))
    # The gap without the cluster less the gap with it, written so that large sums don't cancel.
    shift = F.try_divide(F.col("dd") - F.col("gap") * F.col("dm"), F.col("m") + F.col("dm"))
    spread = changes.join(totals.select(group, "gap", "m"), group).groupBy(group).agg(
        F.count(F.lit(1)).alias("clusters"), F.count(shift).alias("known"), F.sum(shift * shift).alias("squares")
    )
    k = F.col("clusters")
    out = totals.join(spread, group).withColumn("se", F.when(F.col("known") == k, F.sqrt((k - 1) / k * F.col("squares"))))
    raw = F.try_divide("s", "n") - F.try_divide("all_s0", "all_n0")
    return out.select(
        group, "n", raw.alias("gap_raw"), F.col("m").alias("n_matched"), "gap", "se",
        (F.col("gap") - Z_95 * F.col("se")).alias("ci_lower"), (F.col("gap") + Z_95 * F.col("se")).alias("ci_upper"),
    )
