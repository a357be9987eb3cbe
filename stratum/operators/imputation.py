"""Unknown answers filled with those of similar respondents (hot-deck imputation)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import profile
from ..sources.io import materialize
from .ranking import running_totals


@dataclass(frozen=True)
class Gap:
    """What makes a donor similar, the most important attribute first, and which unknown answers may be filled (default: all)."""

    like: Sequence[str | Column]
    fillable: Column | None = None


def _agreements(cells: DataFrame) -> DataFrame:
    """Each profile with all its attributes, with all but the last, and so on down to none."""
    return cells.withColumn("used", F.explode(F.sequence(F.lit(0), F.size("like")))).withColumn("shared", F.slice("like", F.lit(1), F.col("used")))


def fill_from_similar(df: DataFrame, key: str, gaps: Mapping[str, Gap], seed: int = 0) -> DataFrame:
    """``key``, and for each column of ``gaps`` the filled answer and ``donor_<column>``, the key of the row it came from.

    A donor agrees in all attributes of the gap, NULL being a level. Where there
    is none, the last attribute is dropped, then the one before, and so on. An
    answer stays NULL without any donor. ``key`` must be unique.

    Donors stand in one long row, ordered by profile and at random within it, so
    that all who fit a recipient are neighbours, whatever attributes are used.
    The recipients of a stretch come in random order and take donors at equal
    steps from a random start: numbers of uses differ by one at most. Both orders
    follow from hashed keys, so reruns agree. No group is ordered in one task.
    """
    cases = F.array(
        *(
            F.struct(F.lit(name).alias("gap"), F.col(name).isNotNull().alias("known"), (F.lit(True) if gap.fillable is None else gap.fillable).alias("fillable"), profile(gap.like).alias("like"))
            for name, gap in gaps.items()
        )
    )
    long = df.select(F.col(key).alias("id"), F.struct(*gaps).alias("answers"), F.inline(cases)).withColumns(
        {"luck": F.xxhash64("id", "gap", F.lit(seed)), "one": F.lit(1)}
    )
    lined_up = long.where("known").select("gap", "like", "answers", F.col("id").alias("donor"), "one", F.struct("like", "luck", "id").alias("place"))
    donors = materialize(running_totals(lined_up, ["gap"], "place", ["one"]).select("gap", "like", "donor", "answers", F.col("cum_one").alias("at")))
    profiles = donors.groupBy("gap", "like").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    stretches = _agreements(profiles).groupBy("gap", "shared").agg(F.min("first").alias("first"), F.sum("n").alias("donors"))

    open_ = long.where("NOT known AND fillable").select("gap", "like", "id", "one", F.struct("luck", "id").alias("turn"))
    best = _agreements(open_.select("gap", "like").distinct()).join(stretches, ["gap", "shared"]).groupBy("gap", "like").agg(
        F.max_by(F.struct("shared", "first", "donors"), "used").alias("best")
    )
    queues = open_.join(best, ["gap", "like"]).select("gap", "id", "one", "turn", "best.*")
    queued = running_totals(queues, ["gap", "shared"], "turn", ["one"], total_name="sharing")
    start = F.pmod(F.xxhash64("gap", "shared", F.lit(seed)), "donors")
    step = F.expr("(cast(cum_one - 1 as decimal(19, 0)) * cast(donors as decimal(19, 0)) + start) div sharing")
    served = queued.withColumn("start", start).select("gap", "id", (F.col("first") + step).alias("at")).join(donors, ["gap", "at"])
    found = served.groupBy("id").agg(
        *(F.any_value(F.when(F.col("gap") == name, F.struct("donor", F.col(f"answers.{name}").alias("answer"))), True).alias(f"found_{name}") for name in gaps)
    )
    filled = [
        c
        for name in gaps
        for c in (F.coalesce(F.col(name), F.col(f"found_{name}.answer")).alias(name), F.col(f"found_{name}.donor").alias(f"donor_{name}"))
    ]
    return df.join(found.withColumnRenamed("id", key), key, "left").select(key, *filled)
