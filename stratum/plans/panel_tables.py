"""Tables over the panel: wave summaries, correlations, weighted means, income bins and screens.

Exact quantiles use the ranking primitives; the ``approx_*`` jobs use
Spark's sketch aggregates, whose rank error is bounded by ``n / accuracy``
and which need one pass with bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.codes import PANEL_MISSING_CODES, nan_to_null
from ..operators.ranking import _join_small, approx_quantiles, exact_quantiles
from ..operators.tables import gaussian_density, long_values, pairwise_correlations, weighted_mean
from ..sources.io import materialize, read_table, write_csv
from .panel import PANEL_SQL, WAVES, build_panel

HEALTH_VARIABLES = [
    "mental_health_score",
    "physical_health_score",
    "anxiety_level",
    "net_monthly_income",
    "hours_worked_weekly",
    "age_years",
]


def _raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_table(spark, data_dir, w.table, ["pidp"]).withColumn("wave", F.lit(w.letter)) for w in WAVES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def balanced_panel_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant over all raw wave rows: waves with an interview, rows, and whether all waves are present."""
    ids = _raw_ids(spark, data_dir)
    return ids.groupBy(F.col("pidp").alias("participant_id")).agg(
        F.count_distinct("wave").cast("int").alias("n_waves"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("balanced", F.col("n_waves") == len(WAVES))


BALANCED_PANEL_MEMBERS_SQL = """
WITH ids AS (SELECT pidp, 'K' AS wave FROM k_indresp UNION ALL SELECT pidp, 'L' FROM l_indresp
             UNION ALL SELECT pidp, 'N' FROM n_indresp)
SELECT pidp AS participant_id, CAST(count(DISTINCT wave) AS INTEGER) AS n_waves, count(*) AS n_rows,
  count(DISTINCT wave) = 3 AS balanced
FROM ids GROUP BY pidp
"""


def wave_summary(panel: DataFrame, variables: list[str]) -> DataFrame:
    """Mean, sample sd and percentage missing per wave and variable."""
    long = long_values(panel, variables, ["wave"])
    return long.groupBy("wave", "variable").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.bround(F.lit(100.0) * F.count_if(F.col("value").isNull()) / F.count(F.lit(1)), 1).alias("missing_pct"),
    )


def export_wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave and health or economic variable: mean, sd and percentage missing."""
    return wave_summary(build_panel(spark, data_dir), HEALTH_VARIABLES)


def run_wave_summary_export(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the wave summary as a header CSV."""
    return write_csv(export_wave_summary(spark, data_dir).orderBy("wave", "variable"), out_path, single_file=True)


EXPORT_WAVE_SUMMARY_SQL = (
    "WITH "
    + PANEL_SQL
    + ", long AS ("
    + " UNION ALL ".join(f"SELECT wave, '{v}' AS variable, {v} AS value FROM panel" for v in HEALTH_VARIABLES)
    + """)
SELECT wave, variable, avg(value) AS mean, stddev_samp(value) AS std,
  round_even(100.0 * count(*) FILTER (WHERE value IS NULL) / count(*), 1) AS missing_pct
FROM long GROUP BY 1, 2
"""
)


def export_health_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six panel variables over pairwise-complete rows, as a full matrix."""
    return pairwise_correlations(build_panel(spark, data_dir), HEALTH_VARIABLES, both_orders=True)


def run_health_correlations_export(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the 6 by 6 correlation matrix as a header CSV (one row per variable)."""
    long = export_health_correlations(spark, data_dir)
    matrix = long.groupBy("var_a").pivot("var_b", HEALTH_VARIABLES).agg(F.first("r"))
    order = F.array_position(F.array(*[F.lit(v) for v in HEALTH_VARIABLES]), F.col("var_a"))
    return write_csv(matrix.orderBy(order).withColumnRenamed("var_a", "variable"), out_path, single_file=True)


def _corr_sql(pairs: list[tuple[str, str]]) -> str:
    parts = []
    for a, b in pairs:
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        const = f"(min({a}) FILTER (WHERE {both}) = max({a}) FILTER (WHERE {both}) OR min({b}) FILTER (WHERE {both}) = max({b}) FILTER (WHERE {both}))"
        r = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
        parts.append(
            f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND NOT {const} "
            f"THEN {r} END AS r, count(*) FILTER (WHERE {both}) AS n FROM panel"
        )
    return " UNION ALL ".join(parts)


EXPORT_HEALTH_CORRELATIONS_SQL = (
    "WITH " + PANEL_SQL + _corr_sql([(a, b) for a in HEALTH_VARIABLES for b in HEALTH_VARIABLES])
)


def strong_correlations(spark: SparkSession, data_dir: str, min_abs: float = 0.3) -> DataFrame:
    """Unordered pairs of the six panel variables with abs(r) above ``min_abs``."""
    pairs = pairwise_correlations(build_panel(spark, data_dir), HEALTH_VARIABLES)
    return pairs.where((F.col("var_a") != F.col("var_b")) & (F.abs("r") > F.lit(min_abs)))


STRONG_CORRELATIONS_SQL = (
    "WITH "
    + PANEL_SQL
    + ", pairs AS ("
    + _corr_sql([(a, b) for i, a in enumerate(HEALTH_VARIABLES) for b in HEALTH_VARIABLES[i + 1 :]])
    + ") SELECT * FROM pairs WHERE abs(r) > 0.3"
)


def weighted_distress_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectionally weighted mean distress per wave and region, with bases and unusable weights."""
    panel = build_panel(spark, data_dir)
    return weighted_mean(panel, "mental_health_score", "individual_crosssectional_weight", ["wave", "region"]).select(
        "wave", "region", "n_unweighted", "weight_sum", "n_bad_weight", "mean_weighted", "mean_unweighted"
    )


WEIGHTED_DISTRESS_BY_REGION_SQL = (
    "WITH "
    + PANEL_SQL
    + """
SELECT wave, region, count(mental_health_score) AS n_unweighted,
  sum(individual_crosssectional_weight) FILTER (WHERE mental_health_score IS NOT NULL AND individual_crosssectional_weight > 0) AS weight_sum,
  count(*) FILTER (WHERE mental_health_score IS NOT NULL AND (individual_crosssectional_weight IS NULL OR individual_crosssectional_weight <= 0)) AS n_bad_weight,
  sum(mental_health_score * individual_crosssectional_weight) FILTER (WHERE mental_health_score IS NOT NULL AND individual_crosssectional_weight > 0)
   / sum(individual_crosssectional_weight) FILTER (WHERE mental_health_score IS NOT NULL AND individual_crosssectional_weight > 0) AS mean_weighted,
  avg(mental_health_score) AS mean_unweighted
FROM panel GROUP BY 1, 2
"""
)


def group_mean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region over all waves: rows, mean distress and share of all rows."""
    panel = build_panel(spark, data_dir)
    per = panel.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.avg("mental_health_score").alias("mean_distress"))
    total = panel.agg(F.count(F.lit(1)).alias("__all"))
    return per.crossJoin(total).select("region", "n", "mean_distress", (F.col("n") / F.col("__all")).alias("share"))


GROUP_MEAN_SHARE_SQL = (
    "WITH "
    + PANEL_SQL
    + """
SELECT region, count(*) AS n, avg(mental_health_score) AS mean_distress,
  count(*) / (SELECT count(*) FROM panel) AS share
FROM panel GROUP BY 1
"""
)


def minmax_scale(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Scale columns to 0-1 over all rows; a column with fewer than 2 distinct values is unchanged."""
    stats = df.agg(
        *[F.min(c).alias(f"__min_{c}") for c in columns],
        *[F.max(c).alias(f"__max_{c}") for c in columns],
    )
    d = df.crossJoin(stats)
    out = {}
    for c, name in columns.items():
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        out[name] = F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.col(c))
    return d.withColumns(out).drop(*[c for c in d.columns if c.startswith("__")])


def minmax_scaled_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical and mental health scaled to 0-1 over all panel rows."""
    panel = build_panel(spark, data_dir)
    scaled = minmax_scale(panel, {"physical_health_score": "physical_scaled", "mental_health_score": "mental_scaled"})
    return scaled.select("participant_id", "wave", "physical_scaled", "mental_scaled")


MINMAX_SCALED_HEALTH_SQL = (
    "WITH "
    + PANEL_SQL
    + """, s AS (SELECT min(physical_health_score) AS pl, max(physical_health_score) AS ph,
                  min(mental_health_score) AS ml, max(mental_health_score) AS mh FROM panel)
SELECT participant_id, wave,
  CASE WHEN ph > pl THEN (physical_health_score - pl) / (ph - pl) ELSE physical_health_score END AS physical_scaled,
  CASE WHEN mh > ml THEN (mental_health_score - ml) / (mh - ml) ELSE mental_health_score END AS mental_scaled
FROM panel, s
"""
)

QUINTILE_PROBS = [0.2, 0.4, 0.6, 0.8]


def _quintile_of(x, edges: list) -> F.Column:
    expr = F.when(x.isNull(), F.lit("missing"))
    for i, e in enumerate(edges):
        expr = expr.when(x <= e, F.lit(str(i + 1)))
    return expr.otherwise(F.lit("5"))


def quintile_table(values: DataFrame, x: str, edges: DataFrame, with_missing: bool) -> DataFrame:
    """Rows per quintile for given edges (columns e1..e4, lo, hi), zero-filled, plus NULLs as 'missing'."""
    d = values.select(x).crossJoin(edges)
    q = _quintile_of(F.col(x), [F.col(f"e{i}") for i in range(1, 5)])
    counts = d.groupBy(q.alias("quintile")).agg(F.count(F.lit(1)).alias("n"))
    spark = values.sparkSession
    labels = ["1", "2", "3", "4", "5"] + (["missing"] if with_missing else [])
    grid = spark.createDataFrame([(lbl,) for lbl in labels], "quintile string").crossJoin(edges)
    bounds = F.array(F.col("lo"), *[F.col(f"e{i}") for i in range(1, 5)], F.col("hi"))
    idx = F.when(F.col("quintile") != "missing", F.col("quintile").cast("int"))
    out = grid.join(counts, "quintile", "left").fillna({"n": 0})
    return out.select(
        "quintile",
        F.when(idx.isNotNull(), F.element_at(bounds, idx)).cast("double").alias("lower_edge"),
        F.when(idx.isNotNull(), F.element_at(bounds, idx + 1)).cast("double").alias("upper_edge"),
        "n",
    )


def income_edges(panel: DataFrame, x: str = "net_monthly_income") -> DataFrame:
    """One row: min (lo), the interpolated 20/40/60/80% quantiles (e1..e4) and max (hi)."""
    q = exact_quantiles(panel, x, QUINTILE_PROBS, names=["e1", "e2", "e3", "e4"])
    mm = panel.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    return q.drop("n").crossJoin(mm)


def income_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile edges of panel net monthly income and rows per quintile, plus NULL income as 'missing'."""
    panel = materialize(build_panel(spark, data_dir).select("net_monthly_income"))
    return quintile_table(panel, "net_monthly_income", income_edges(panel), with_missing=True)


INCOME_QUINTILES_SQL = (
    "WITH "
    + PANEL_SQL
    + """, e AS (SELECT min(net_monthly_income) AS lo, quantile_cont(net_monthly_income, 0.2) AS e1,
   quantile_cont(net_monthly_income, 0.4) AS e2, quantile_cont(net_monthly_income, 0.6) AS e3,
   quantile_cont(net_monthly_income, 0.8) AS e4, max(net_monthly_income) AS hi FROM panel),
lab AS (SELECT CASE WHEN net_monthly_income IS NULL THEN 'missing' WHEN net_monthly_income <= e1 THEN '1'
   WHEN net_monthly_income <= e2 THEN '2' WHEN net_monthly_income <= e3 THEN '3'
   WHEN net_monthly_income <= e4 THEN '4' ELSE '5' END AS quintile FROM panel, e),
g AS (SELECT * FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('missing')) v(quintile))
SELECT g.quintile,
  CASE g.quintile WHEN '1' THEN lo WHEN '2' THEN e1 WHEN '3' THEN e2 WHEN '4' THEN e3 WHEN '5' THEN e4 END AS lower_edge,
  CASE g.quintile WHEN '1' THEN e1 WHEN '2' THEN e2 WHEN '3' THEN e3 WHEN '4' THEN e4 WHEN '5' THEN hi END AS upper_edge,
  (SELECT count(*) FROM lab WHERE lab.quintile = g.quintile) AS n
FROM g, e
"""
)


def approx_income_quintiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based income quintile edges (rank error <= n / accuracy), exact max, exact counts for those edges."""
    panel = build_panel(spark, data_dir).where(F.col("net_monthly_income").isNotNull())
    q = approx_quantiles(panel, "net_monthly_income", QUINTILE_PROBS, names=["e1", "e2", "e3", "e4"], accuracy=accuracy)
    mm = panel.agg(F.min("net_monthly_income").alias("lo"), F.max("net_monthly_income").alias("hi"))
    edges = q.drop("n").crossJoin(mm)
    table = quintile_table(panel, "net_monthly_income", edges, with_missing=False)
    return table.select("quintile", "upper_edge", "n")


def approx_describe_scores(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per wave: exact n and mean, sketch quartiles of distress and income."""
    panel = build_panel(spark, data_dir)
    long = long_values(panel, ["mental_health_score", "net_monthly_income"], ["wave"]).where(
        F.col("value").isNotNull()
    )
    arr = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy("wave", "variable").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), arr.alias("q"))
    return out.select(
        "wave",
        "variable",
        "n",
        "mean",
        F.element_at("q", 1).alias("q25"),
        F.element_at("q", 2).alias("median"),
        F.element_at("q", 3).alias("q75"),
    )


def approx_distinct_participants(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants per wave and over all waves (raw rows)."""
    ids = _raw_ids(spark, data_dir)
    per_wave = ids.groupBy(F.col("wave").alias("scope")).agg(F.approx_count_distinct("pidp", rsd).alias("approx_distinct"))
    overall = ids.agg(F.approx_count_distinct("pidp", rsd).alias("approx_distinct")).select(
        F.lit("all").alias("scope"), "approx_distinct"
    )
    return per_wave.unionByName(overall).select("scope", F.col("approx_distinct").cast("double"))


def income_histogram_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width income histogram whose bin count follows the Freedman-Diaconis rule, clamped to 10-40."""
    panel = materialize(build_panel(spark, data_dir).where(F.col("net_monthly_income").isNotNull()).select("net_monthly_income"))
    x = "net_monthly_income"
    q = exact_quantiles(panel, x, [0.25, 0.75], names=["q25", "q75"])
    mm = panel.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    st = q.crossJoin(mm)
    iqr = F.col("q75") - F.col("q25")
    span = F.col("hi") - F.col("lo")
    fd_width = F.lit(2.0) * iqr / F.pow(F.col("n").cast("double"), F.lit(1.0 / 3.0))
    k = F.when((iqr == 0) | (span == 0), F.lit(20)).otherwise(
        F.least(F.lit(40), F.greatest(F.lit(10), F.ceil(span / fd_width).cast("int")))
    )
    st = st.withColumn("k", k.cast("int")).withColumn("width", span / F.col("k"))
    idx = F.floor((F.col(x) - F.col("lo")) / F.col("width")).cast("int") + 1
    binned = panel.select(x).crossJoin(st.select("lo", "width", "k")).withColumn(
        "bin", F.when(F.col("width") > 0, F.least(idx, F.col("k"))).otherwise(F.lit(1))
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, 41).select(F.col("id").cast("int").alias("bin")).crossJoin(st.select("lo", "width", "k"))
    grid = grid.where(F.col("bin") <= F.col("k"))
    out = grid.join(counts, "bin", "left").fillna({"n": 0})
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        "n",
    )


MAD_VARIABLES = ["mental_health_score", "physical_health_score", "net_monthly_income", "hours_worked_weekly"]


def mad_outliers(spark: SparkSession, data_dir: str, cutoff: float = 3.5) -> DataFrame:
    """Modified z-score screen: abs(0.6745 (x - median) / MAD) above the cutoff, per variable."""
    panel = materialize(build_panel(spark, data_dir).select(*MAD_VARIABLES))
    total = panel.agg(F.count(F.lit(1)).alias("__rows"))
    long = long_values(panel, MAD_VARIABLES).where(F.col("value").isNotNull())
    med = exact_quantiles(long, "value", [0.5], by=["variable"], names=["median"]).drop("n")
    dev = materialize(_join_small(long, med, ["variable"]).withColumn("absdev", F.abs(F.col("value") - F.col("median"))))
    mad = exact_quantiles(dev, "absdev", [0.5], by=["variable"], names=["mad"]).drop("n")
    scored = _join_small(dev, mad, ["variable"])
    z = F.abs(F.lit(0.6745) * F.try_divide(F.col("value") - F.col("median"), F.col("mad")))
    counts = scored.groupBy("variable").agg(
        F.first("median").alias("median"),
        F.first("mad").alias("mad"),
        F.count(F.when((F.col("mad") != 0) & (z > F.lit(cutoff)), F.lit(1))).alias("__out"),
    )
    out = counts.crossJoin(total)
    n_out = F.when(F.col("mad") != 0, F.col("__out"))
    return out.select(
        "variable",
        "median",
        "mad",
        n_out.alias("n_outliers"),
        (F.lit(100.0) * n_out / F.col("__rows")).alias("pct_outliers"),
    )


MAD_OUTLIERS_SQL = (
    "WITH "
    + PANEL_SQL
    + ", long AS ("
    + " UNION ALL ".join(f"SELECT '{v}' AS variable, {v} AS value FROM panel WHERE {v} IS NOT NULL" for v in MAD_VARIABLES)
    + """), m AS (SELECT variable, median(value) AS median FROM long GROUP BY 1),
d AS (SELECT l.variable, l.value, m.median, abs(l.value - m.median) AS ad FROM long l JOIN m USING (variable)),
md AS (SELECT variable, median(ad) AS mad FROM d GROUP BY 1)
SELECT m.variable, m.median, md.mad,
  CASE WHEN md.mad <> 0 THEN (SELECT count(*) FROM d WHERE d.variable = m.variable
        AND abs(0.6745 * (d.value - d.median) / md.mad) > 3.5) END AS n_outliers,
  CASE WHEN md.mad <> 0 THEN 100.0 * (SELECT count(*) FROM d WHERE d.variable = m.variable
        AND abs(0.6745 * (d.value - d.median) / md.mad) > 3.5) / (SELECT count(*) FROM panel) END AS pct_outliers
FROM m JOIN md USING (variable)
"""
)

DENSITY_GRID = [i * 0.5 for i in range(73)]


def distress_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of panel distress per wave on the grid 0, 0.5, ..., 36."""
    panel = build_panel(spark, data_dir)
    return gaussian_density(panel, "mental_health_score", ["wave"], DENSITY_GRID).select("wave", "x", "density")


DISTRESS_DENSITY_SQL = (
    "WITH "
    + PANEL_SQL
    + """, v AS (SELECT wave, mental_health_score AS xi FROM panel WHERE mental_health_score IS NOT NULL),
s AS (SELECT wave, count(*) AS n, stddev_samp(xi) * pow(count(*), -0.2) AS h FROM v GROUP BY 1),
g AS (SELECT range * 0.5 AS x FROM range(0, 73))
SELECT v.wave, g.x, sum(exp(-0.5 * ((g.x - v.xi) / s.h) ^ 2) / sqrt(2 * pi())) / (any_value(s.n) * any_value(s.h)) AS density
FROM v JOIN s USING (wave) CROSS JOIN g GROUP BY 1, 2
"""
)

# Missing-value reasons of the panel's raw codes ('NA' for NULL or NaN).
REASON_NA = "NA"


def missing_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave and coded variable over all raw rows: count and share of each missing-value reason."""
    frames = []
    for w in WAVES:
        raw = read_table(spark, data_dir, w.table)
        doubles = [
            f.name
            for f in raw.schema.fields
            if isinstance(f.dataType, DoubleType)
            and not f.name.endswith("_xw")
            and not f.name.endswith("_lw")
            and f.name != f"{w.prefix}fimnnet_dv"
        ]
        named = raw.select(*[F.col(c).alias(c[len(w.prefix) :]) for c in doubles])
        cols = named.columns
        long = named.unpivot([], cols, "variable", "value")
        v = nan_to_null("value")
        reason = F.when(v.isNull(), F.lit(REASON_NA))
        for code, label in PANEL_MISSING_CODES.items():
            reason = reason.when(v == F.lit(code), F.lit(label))
        reason = reason.otherwise(F.lit("observed"))
        frames.append(long.select(F.lit(w.letter).alias("wave"), "variable", reason.alias("reason")))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    counts = stacked.groupBy("wave", "variable", "reason").agg(F.count(F.lit(1)).alias("n"))
    rows = stacked.groupBy("wave", "variable").agg(F.count(F.lit(1)).alias("__rows"))
    out = counts.join(rows, ["wave", "variable"])
    return out.select("wave", "variable", "reason", "n", (F.lit(100.0) * F.col("n") / F.col("__rows")).alias("pct"))


__all__ = [
    "balanced_panel_members",
    "export_wave_summary",
    "export_health_correlations",
    "strong_correlations",
    "weighted_distress_by_region",
    "group_mean_share",
    "minmax_scaled_health",
    "income_quintiles",
    "approx_income_quintiles",
    "approx_describe_scores",
    "approx_distinct_participants",
    "income_histogram_fd",
    "mad_outliers",
    "distress_density",
    "missing_reason_summary",
]
