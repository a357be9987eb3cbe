"""Tables that compare groups: weighted levels, moves between distress bands, calibration per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from .cross_section import CROSS_SECTION_SQL, decoded_cross_section
from .cross_section_tables import LEVEL_VARIABLES
from .panel import WAVES, decoded_waves, earliest_interview
from .risk_evaluation import scored

DISTRESS_BANDS = ["low", "raised", "high", "missing"]
CALIBRATED_ATTRIBUTES = ["sex", "age_group", "income_quintile", "ethnicity"]
MIN_GROUP = 10


def weighted_level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each level by rows and by interview weight, with the rows whose weight is unusable."""
    cs = decoded_cross_section(spark, data_dir)
    weight = F.when((F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight"))
    levels = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("level")) for v in LEVEL_VARIABLES])
    counts = cs.select(F.explode(levels).alias("of"), weight.alias("w")).groupBy("of.variable", "of.level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("w").isNull()).alias("n_bad_weight"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("weight_sum"),
    )
    whole = Window.partitionBy("variable")  # a handful of levels
    return counts.select(
        "variable", "level", "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(whole)).alias("pct_unweighted"), "n_bad_weight",
        "weight_sum", F.try_divide(F.lit(100.0) * F.col("weight_sum"), F.sum("weight_sum").over(whole)).alias("pct_weighted"),
    )


WEIGHTED_LEVEL_FREQUENCIES_SQL = (
    "WITH "
    + CROSS_SECTION_SQL
    + ",\nlong AS ("
    + " UNION ALL ".join(f"SELECT '{v}' AS variable, {v} AS level, weight FROM cs" for v in LEVEL_VARIABLES)
    + """),
usable AS (SELECT variable, level, CASE WHEN weight > 0 AND NOT isnan(weight) THEN weight END AS w FROM long)
SELECT variable, level, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct_unweighted,
  count(*) - count(w) AS n_bad_weight, coalesce(sum(w), 0) AS weight_sum,
  100.0 * coalesce(sum(w), 0) / nullif(sum(sum(w)) OVER (PARTITION BY variable), 0) AS pct_weighted
FROM usable GROUP BY 1, 2
"""
)


def panel_transition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants by distress band in one wave and in the next, all combinations present."""
    score = F.col("scghq1_dv")
    band = (
        F.when(score.isNull() | F.isnan(score) | (score < 0) | (score > 36), "missing")
        .when(score <= 15, "low").when(score <= 20, "raised").otherwise("high")
    )
    waves = decoded_waves(spark, data_dir).select("pidp", "wave", "istrtdat", "scghq1_dv")
    bands = earliest_interview(waves, ["pidp", "wave"]).withColumn("band", band)
    letters = [w.letter for w in WAVES]
    people = bands.groupBy("pidp").agg(*[F.max(F.when(F.col("wave") == x, F.col("band"))).alias(x) for x in letters])
    pairs = list(zip(letters, letters[1:]))
    moves = F.array(*[
        F.struct(F.lit(a).alias("wave_from"), F.lit(b).alias("wave_to"), F.col(a).alias("band_from"), F.col(b).alias("band_to"))
        for a, b in pairs
    ])
    keys = ["wave_from", "wave_to", "band_from", "band_to"]
    counts = people.select(F.inline(moves)).where("band_from IS NOT NULL AND band_to IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = [(a, b, x, y) for a, b in pairs for x in DISTRESS_BANDS for y in DISTRESS_BANDS]
    grid = spark.createDataFrame(cells, "wave_from string, wave_to string, band_from string, band_to string")
    full = grid.join(counts, keys, "left").fillna({"n": 0})
    start = F.sum("n").over(Window.partitionBy("wave_from", "wave_to", "band_from"))  # four cells
    return full.withColumn("pct_of_from", F.try_divide(F.lit(100.0) * F.col("n"), start))


def _bands_sql() -> str:
    parts = [
        f"SELECT pidp, '{w.letter}' AS wave, {w.prefix}scghq1_dv AS s FROM {w.table} "
        f"QUALIFY row_number() OVER (PARTITION BY pidp ORDER BY {w.prefix}istrtdat) = 1"
        for w in WAVES
    ]
    return " UNION ALL ".join(f"({p})" for p in parts)


PANEL_TRANSITION_TABLE_SQL = f"""
WITH bands AS (
  SELECT pidp, wave, CASE WHEN s IS NULL OR isnan(s) OR s < 0 OR s > 36 THEN 'missing' WHEN s <= 15 THEN 'low'
    WHEN s <= 20 THEN 'raised' ELSE 'high' END AS band FROM ({_bands_sql()})
),
names AS (SELECT unnest(['low', 'raised', 'high', 'missing']) AS band),
pairs AS (SELECT * FROM (VALUES ('K', 'L'), ('L', 'N')) AS p(wave_from, wave_to)),
moves AS (
  SELECT a.wave AS wave_from, b.wave AS wave_to, a.band AS band_from, b.band AS band_to, count(*) AS n
  FROM bands a JOIN bands b USING (pidp) GROUP BY ALL
)
SELECT p.wave_from, p.wave_to, f.band AS band_from, t.band AS band_to, coalesce(m.n, 0) AS n,
  100.0 * coalesce(m.n, 0) / nullif(sum(coalesce(m.n, 0)) OVER (PARTITION BY p.wave_from, f.band), 0) AS pct_of_from
FROM pairs p CROSS JOIN names f CROSS JOIN names t LEFT JOIN moves m
  ON (m.wave_from, m.wave_to, m.band_from, m.band_to) = (p.wave_from, p.wave_to, f.band, t.band)
"""


def subgroup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed rate in six quantile bins of each model's scores within each group of 10 rows or more."""
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in CALIBRATED_ATTRIBUTES])
    rows = scored(spark, data_dir).where(~F.isnan("score")).select("model", "score", "y_true", F.inline(groups))
    keys = ["model", "attribute", "group_value"]
    bins = ev.calibration_curve(rows, keys, bins=6)
    size = F.sum("n").over(Window.partitionBy(*keys))  # six bins
    return bins.withColumn("__size", size).where(F.col("__size") >= MIN_GROUP).drop("__size")


SUBGROUP_CALIBRATION_SQL = """
WITH rows AS (
  UNPIVOT (SELECT model, y_true, score, sex, age_group, income_quintile, ethnicity FROM risk_scores
    WHERE y_true IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
  ON sex, age_group, income_quintile, ethnicity INTO NAME attribute VALUE group_value
),
edges AS (
  SELECT model, attribute, group_value, quantile_cont(score, [1/6, 2/6, 3/6, 4/6, 5/6]) AS e
  FROM rows GROUP BY ALL HAVING count(*) >= 10
)
SELECT model, attribute, group_value, CAST(1 + len(list_filter(e, lambda x : x < score)) AS INTEGER) AS bin, count(*) AS n,
  avg(score) AS mean_score, avg(y_true) AS observed_rate
FROM rows JOIN edges USING (model, attribute, group_value) GROUP BY ALL
"""
