"""Tests and models of distress: contingency and rank tests, the robust distress regression, pooled and panel models.

The distress regression: GHQ-12 score on gambling severity, sex, age band,
income quintile and severity-by-sex and severity-by-income interactions,
treatment-coded with empty levels dropped, over harmonised cross-section
rows with known scores, sex and age band ('missing' income is a level).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PGSI_3CAT_LEVELS
from ..functions.harmonise import AGE_BAND_LEVELS, MISSING, QUINTILE_LEVELS, harmonise_sex, parse_age_band
from ..operators.inference import (
    LinearFit,
    Term,
    anova_type2,
    chi_square,
    chi_square_by,
    coefficient_rows,
    fit_gee_exchangeable,
    fit_least_squares,
    interact,
    kruskal_wallis,
    mann_whitney,
    present_levels_many,
    rows_frame,
    treatment_columns,
    wald_terms,
)
from ..functions.stats import norm_two_sided
from ..sources.io import materialize, write_csv
from .cross_section import decoded_cross_section
from .harmonised import HARMONISED_SQL, harmonise_cross_section, harmonised_frame, zscore_within

INCOME_LEVELS = [*QUINTILE_LEVELS, MISSING]
TERM_ORDER = ["sex", "age", "income", "pgsi_score", "pgsi_score:sex", "pgsi_score:income"]
CONTAINS = {"pgsi_score:sex": {"sex", "pgsi_score"}, "pgsi_score:income": {"income", "pgsi_score"}}


def chi_square_risk_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of the three-level risk band and sex, with Cramér's V."""
    cs = decoded_cross_section(spark, data_dir)
    return chi_square(cs, "pgsi_3cat", "sex", PGSI_3CAT_LEVELS, ["male", "female"])


def any_risk_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether having any gambling risk depends on sex and on age band, with effect sizes.

    A variable has a row even if no respondent can be counted for it.
    """
    risk = (F.col("pgsi_3cat") != "No risk").cast("int")
    rows = decoded_cross_section(spark, data_dir).where(F.col("pgsi_3cat").isNotNull())
    variables = {"sex": harmonise_sex("sex"), "age_group": parse_age_band("age_group")}
    pairs = F.array(*(F.struct(F.lit(v).alias("variable"), level.alias("level")) for v, level in variables.items()))
    long = rows.select(risk.alias("risk"), F.inline(pairs)).where(F.col("level") != MISSING)
    tests = chi_square_by(long, "variable", "risk", "level")
    every = spark.createDataFrame([(v,) for v in variables], "variable string")
    return every.join(tests, "variable", "left").fillna(0, ["n", "df"])


def mann_whitney_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of distress: any gambling risk (severity > 0) against none."""
    cs = decoded_cross_section(spark, data_dir).where(F.col("pgsi_score").isNotNull())
    cs = cs.withColumn("__risk", (F.col("pgsi_score") > 0).cast("int"))
    return mann_whitney(cs, "ghq12_score", "__risk")


def kruskal_wallis_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of distress across the four risk bands with more than 10 rows each."""
    cs = decoded_cross_section(spark, data_dir)
    return kruskal_wallis(cs, "ghq12_score", "pgsi_category", min_size=11)


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distress regression's rows, materialised once: levels and both fit passes read them."""
    h = harmonise_cross_section(decoded_cross_section(spark, data_dir))
    return materialize(h.where(
        F.col("ghq12_score").isNotNull()
        & F.col("pgsi_score").isNotNull()
        & (F.col("sex_harmonised") != MISSING)
        & (F.col("age_group_harmonised") != MISSING)
    ).select("ghq12_score", "pgsi_score", "sex_harmonised", "age_group_harmonised", "income_quintile_harmonised"))


def distress_terms(sample: DataFrame) -> list[Term]:
    lv = present_levels_many(
        sample,
        {"sex_harmonised": ["female", "male"], "age_group_harmonised": AGE_BAND_LEVELS, "income_quintile_harmonised": INCOME_LEVELS},
    )
    sexes, ages, incomes = lv["sex_harmonised"], lv["age_group_harmonised"], lv["income_quintile_harmonised"]
    sex_cols = treatment_columns("sex_harmonised", sexes, "female", "sex")
    age_cols = treatment_columns("age_group_harmonised", ages, "18–24", "age")
    inc_cols = treatment_columns("income_quintile_harmonised", incomes, "1", "income")
    pgsi = ("pgsi_score", F.col("pgsi_score"))
    return [
        Term("Intercept", [("Intercept", F.lit(1.0))]),
        Term("pgsi_score", [pgsi]),
        Term("sex", sex_cols),
        Term("age", age_cols),
        Term("income", inc_cols),
        interact("pgsi_score:sex", pgsi, sex_cols),
        interact("pgsi_score:income", pgsi, inc_cols),
    ]


def _non_empty(terms: list[Term]) -> list[Term]:
    return [t for t in terms if t.columns]


def fit_distress(spark: SparkSession, data_dir: str, robust: bool = True, drop_missing_income: bool = False) -> LinearFit:
    sample = regression_sample(spark, data_dir)
    if drop_missing_income:
        sample = sample.where(F.col("income_quintile_harmonised") != MISSING)
    return fit_least_squares(sample, "ghq12_score", _non_empty(distress_terms(sample)), robust=robust)


HC3_SCHEMA = "term string, coef double, se double, z double, pval double, ci_lower double, ci_upper double, star string"


def distress_regression_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the distress regression with HC3 standard errors and normal inference."""
    fit = fit_distress(spark, data_dir)
    rows = coefficient_rows(fit, robust=True)
    for r in rows:
        r["z"] = r["stat"]
        r["star"] = "*" if r["pval"] is not None and r["pval"] < 0.05 else ""
    return rows_frame(spark, rows, HC3_SCHEMA)


def run_distress_regression_export(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the coefficient table as a header CSV."""
    return write_csv(distress_regression_hc3(spark, data_dir), out_path, single_file=True)


def distress_ols_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distress regression with classical standard errors and t inference."""
    fit = fit_distress(spark, data_dir, robust=False)
    rows = coefficient_rows(fit, robust=False)
    for r in rows:
        r["t"] = r["stat"]
    return rows_frame(spark, rows, "term string, coef double, se double, t double, pval double, ci_lower double, ci_upper double")


def distress_anova_type2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type II ANOVA of the distress regression (classical sums of squares)."""
    fit = fit_distress(spark, data_dir, robust=False)
    order = [t for t in TERM_ORDER if t in fit.term_columns]
    rows = anova_type2(fit, order, CONTAINS)
    return rows_frame(spark, rows, "term string, ss double, df double, f double, pval double, partial_eta_sq double")


def run_anova_export(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_csv(distress_anova_type2(spark, data_dir), out_path, single_file=True)


def distress_wald_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint HC3 Wald test per model term."""
    fit = fit_distress(spark, data_dir)
    order = [t for t in TERM_ORDER if t in fit.term_columns]
    return rows_frame(spark, wald_terms(fit, order), "term string, wald_chi2 double, df int, pval double")


def distress_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, R-squared, adjusted R-squared and the eight coefficients with the smallest HC3 p-values."""
    fit = fit_distress(spark, data_dir)
    rows = coefficient_rows(fit, robust=True)
    ranked = sorted(rows, key=lambda r: (r["pval"], r["term"]))[:8]
    out = [
        {
            "rank": i + 1,
            "term": r["term"],
            "pval": r["pval"],
            "n": int(fit.n),
            "r_squared": fit.r_squared,
            "adj_r_squared": fit.adj_r_squared,
        }
        for i, r in enumerate(ranked)
    ]
    return rows_frame(spark, out, "rank int, term string, pval double, n bigint, r_squared double, adj_r_squared double")


def income_sensitivity_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distress regression with and without respondents of missing income, side by side."""
    out = []
    for name, drop in [("incl_missing_income", False), ("income_nonmissing", True)]:
        fit = fit_distress(spark, data_dir, drop_missing_income=drop)
        for r in coefficient_rows(fit, robust=True):
            out.append({"fit": name, **r})
    return rows_frame(
        spark, out, "fit string, term string, coef double, se double, pval double, ci_lower double, ci_upper double"
    )


def run_sensitivity_export(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write one coefficient table per fit as a header CSV."""
    both = materialize(income_sensitivity_fits(spark, data_dir))
    fits = ("incl_missing_income", "income_nonmissing")
    return {f: write_csv(both.where(F.col("fit") == f).drop("fit"), f"{out_dir.rstrip('/')}/distress_{f}", single_file=True) for f in fits}


def pooled_source_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress standardised within source, on source, sex, age band and source interactions, with HC3."""
    h = harmonised_frame(spark, data_dir, with_income=False).where(
        F.col("outcome").isNotNull() & F.col("sex_harmonised").isin("male", "female") & (F.col("age_group_harmonised") != MISSING)
    )
    z = materialize(zscore_within(h, "outcome", ["dataset"]).withColumnRenamed("z", "mh_z"))
    lv = present_levels_many(
        z, {"dataset": ["HSE", "UKHLS"], "sex_harmonised": ["male", "female"], "age_group_harmonised": AGE_BAND_LEVELS}
    )
    datasets, sexes, ages = lv["dataset"], lv["sex_harmonised"], lv["age_group_harmonised"]
    ds = treatment_columns("dataset", datasets, "HSE", "dataset")
    sx = treatment_columns("sex_harmonised", sexes, "male", "sex")
    ag = treatment_columns("age_group_harmonised", ages, "18–24", "age")
    terms = [
        Term("Intercept", [("Intercept", F.lit(1.0))]),
        Term("dataset", ds),
        Term("sex", sx),
        Term("age", ag),
        Term("dataset:sex", [(f"{dn}:{sn}", de * se) for dn, de in ds for sn, se in sx]),
        Term("dataset:age", [(f"{dn}:{an}", de * ae) for dn, de in ds for an, ae in ag]),
    ]
    fit = fit_least_squares(z, "mh_z", _non_empty(terms), robust=True)
    rows = coefficient_rows(fit, robust=True)
    return rows_frame(spark, rows, "term string, coef double, se double, pval double, ci_lower double, ci_upper double")


EMPLOYMENT_LEVELS = ["full_time", "part_time", "not_employed"]


def panel_gee_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchangeable Gaussian GEE of panel distress on income quintile, employment, sex and centred age."""
    h = harmonised_frame(spark, data_dir).where(F.col("dataset") == "UKHLS")
    h = h.where(
        F.col("outcome").isNotNull()
        & F.col("age_years").isNotNull()
        & F.col("sex_harmonised").isin("male", "female")
        & (F.col("income_quintile_harmonised") != MISSING)
        & F.col("employment").isNotNull()
    )
    h = materialize(h.select("participant_id", "outcome", "age_years", "sex_harmonised", "income_quintile_harmonised", "employment"))
    mean_age = h.agg(F.avg("age_years").alias("__mean_age"))
    h = h.crossJoin(mean_age).withColumn("age_c", F.col("age_years") - F.col("__mean_age"))
    lv = present_levels_many(
        h, {"income_quintile_harmonised": QUINTILE_LEVELS, "employment": EMPLOYMENT_LEVELS, "sex_harmonised": ["female", "male"]}
    )
    incomes, jobs, sexes = lv["income_quintile_harmonised"], lv["employment"], lv["sex_harmonised"]
    terms = [
        Term("Intercept", [("Intercept", F.lit(1.0))]),
        Term("income", treatment_columns("income_quintile_harmonised", incomes, "1", "income")),
        Term("employment", treatment_columns("employment", jobs, "full_time", "employment")),
        Term("sex", treatment_columns("sex_harmonised", sexes, "female", "sex")),
        Term("age_c", [("age_c", F.col("age_c"))]),
    ]
    fit = fit_gee_exchangeable(h, "outcome", "participant_id", _non_empty(terms))
    rows = []
    for i, name in enumerate(fit.names):
        se = float(fit.cov[i, i]) ** 0.5
        coef = float(fit.coef[i])
        rows.append({"term": name, "coef": coef, "se": se, "pval": norm_two_sided(coef / se), "exch_corr": fit.alpha})
    return rows_frame(spark, rows, "term string, coef double, se double, pval double, exch_corr double")


ANY_RISK_CHI_SQUARE_SQL = (
    "WITH "
    + HARMONISED_SQL
    + """, r AS (SELECT CAST(pgsi_3cat <> 'No risk' AS INT) AS risk, sex_harmonised, age_group_harmonised
      FROM cs JOIN h ON h.dataset = 'HSE' AND h.participant_id = cs.participant_id WHERE pgsi_3cat IS NOT NULL),
long AS (SELECT 'sex' AS variable, sex_harmonised AS level, risk FROM r UNION ALL SELECT 'age_group', age_group_harmonised, risk FROM r),
c AS (SELECT variable, level, risk, count(*) AS obs FROM long WHERE level <> 'missing' GROUP BY 1, 2, 3),
ra AS (SELECT variable, level, sum(obs) AS a FROM c GROUP BY 1, 2), rb AS (SELECT variable, risk, sum(obs) AS b FROM c GROUP BY 1, 2),
t AS (SELECT ra.variable, ra.level, rb.risk, a, b, coalesce(obs, 0) AS obs,
        sum(coalesce(obs, 0)) OVER (PARTITION BY ra.variable) AS n
      FROM ra JOIN rb USING (variable) LEFT JOIN c ON c.variable = ra.variable AND c.level = ra.level AND c.risk = rb.risk),
s AS (SELECT variable, CAST(any_value(n) AS BIGINT) AS n, count(DISTINCT level) AS lv, count(DISTINCT risk) AS rk FROM t GROUP BY 1),
x AS (SELECT t.variable, s.n, (lv - 1) * (rk - 1) AS df, least(lv, rk) - 1 AS k,
        sum(pow(CASE WHEN (lv - 1) * (rk - 1) = 1 THEN greatest(abs(obs - a * b / s.n) - 0.5, 0) ELSE abs(obs - a * b / s.n) END, 2) / (a * b / s.n)) AS chi2
      FROM t JOIN s USING (variable) GROUP BY 1, 2, 3, 4)
SELECT variable, n, CAST(df AS INT) AS df, chi2, sqrt(chi2 / (n * k)) AS cramers_v FROM x
"""
)
