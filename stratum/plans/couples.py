"""How far partners in the panel share their distress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import recode
from ..sources.io import materialize
from .cross_section import SEX_LABELS
from .panel import WAVES, decoded_waves, earliest_interview


def couples(people: DataFrame) -> DataFrame:
    """One row for each two people of a wave of whom one names the other as partner.

    ``people`` has one row for each ``wave`` and ``pidp``, with ``ppid``, ``sex``
    and ``score``. A couple that names each other is found from its smaller id,
    so no pairs need to be compared afterwards. The many people without a partner
    leave before the join.
    """
    naming = people.where((F.col("ppid") > 0) & (F.col("ppid") != F.col("pidp")))
    other = people.select("wave", F.col("pidp").alias("ppid"), *(F.col(c).alias(f"other_{c}") for c in ("sex", "score")), F.col("ppid").alias("named_back"))
    mutual = F.col("named_back").eqNullSafe(F.col("pidp"))
    return naming.join(other, ["wave", "ppid"]).where(~mutual | (F.col("pidp") < F.col("ppid")))


def shared_distress(pairs: DataFrame) -> DataFrame:
    """Size, mean absolute difference and correlation of scores per wave and kind of couple.

    The correlation counts each couple from either side. It then follows from the
    variance of the couples' sums and the mean square of their differences.
    """
    both = F.concat_ws("-", F.array_sort(F.array("sex", "other_sex")))
    kind = F.when(F.col("sex").isNull() | F.col("other_sex").isNull(), "unknown").otherwise(both)
    total, difference = F.col("score") + F.col("other_score"), F.col("score") - F.col("other_score")
    alike, apart = F.var_pop(total), F.avg(difference * difference)
    return pairs.groupBy("wave", kind.alias("couple_type")).agg(
        F.count(F.lit(1)).alias("n_couples"),
        F.count(total).alias("n_scored"),
        F.avg(F.abs(difference)).alias("mean_difference"),
        F.try_divide(alike - apart, alike + apart).alias("correlation"),
    )


def couple_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave and kind of couple: how many couples there are, and how alike partners' distress is."""
    people = earliest_interview(decoded_waves(spark, data_dir), ["pidp", "wave"]).select(
        "wave", "pidp", "ppid", recode("sex_dv", SEX_LABELS).alias("sex"), F.col("scghq1_dv").alias("score")
    )
    return shared_distress(couples(materialize(people)))


COUPLE_DISTRESS_SQL = (
    "WITH p AS ("
    + " UNION ALL ".join(
        f"""(SELECT '{w.letter}' AS wave, pidp, {w.prefix}ppid AS ppid, CASE {w.prefix}sex_dv WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
  CASE WHEN NOT isnan({w.prefix}scghq1_dv) AND {w.prefix}scghq1_dv NOT IN (-9, -8, -7, -2, -1) THEN {w.prefix}scghq1_dv END AS score
  FROM {w.table} QUALIFY row_number() OVER (PARTITION BY pidp ORDER BY {w.prefix}istrtdat) = 1)"""
        for w in WAVES
    )
    + """),
c AS (SELECT DISTINCT a.wave, least(a.pidp, b.pidp) AS one, greatest(a.pidp, b.pidp) AS two
      FROM p a JOIN p b ON a.wave = b.wave AND a.ppid = b.pidp AND a.pidp <> b.pidp),
s AS (SELECT c.wave, a.score AS x, b.score AS y, CASE WHEN a.sex IS NULL OR b.sex IS NULL THEN 'unknown'
        ELSE least(a.sex, b.sex) || '-' || greatest(a.sex, b.sex) END AS couple_type
      FROM c JOIN p a ON a.wave = c.wave AND a.pidp = one JOIN p b ON b.wave = c.wave AND b.pidp = two),
r AS (SELECT wave, couple_type, CASE WHEN count(DISTINCT x) > 1 THEN corr(x, y) END AS correlation
      FROM (SELECT wave, couple_type, x, y FROM s UNION ALL SELECT wave, couple_type, y, x FROM s) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2)
SELECT wave, couple_type, count(*) AS n_couples, count(x + y) AS n_scored, avg(abs(x - y)) AS mean_difference, any_value(correlation) AS correlation
FROM s LEFT JOIN r USING (wave, couple_type) GROUP BY 1, 2
"""
)
