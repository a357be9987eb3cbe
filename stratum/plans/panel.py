"""Panel job: three wave files to one stacked, balanced, decoded panel.

Each wave file carries a wave-letter prefix on every column but the person
id. The job strips the prefix, decodes the panel's missing codes, keeps one
interview per person and wave (the earliest start; later re-sends are
dropped), keeps people interviewed in every wave, and stacks the waves.

Scale notes: the per-wave de-duplication is a hash aggregate keyed on the
person id (``min`` of a struct led by the start time), so a hot id collapses
map-side. The balance filter then counts each person's few remaining rows, so
every wave file is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import PANEL_MISSING_CODES, decode_codes, nan_to_null
from ..sources.io import read_table, require_columns, write_by_wave


@dataclass(frozen=True)
class Wave:
    letter: str
    number: int
    table: str
    anxiety: str

    @property
    def prefix(self) -> str:
        return f"{self.letter.lower()}_"


# The panel's waves: letter, wave number, raw table and the anxiety item it carries.
WAVES = [
    Wave("K", 11, "k_indresp", "mhealthtyp1"),
    Wave("L", 12, "l_indresp", "mhealthtyp1"),
    Wave("N", 14, "n_indresp", "mhgad"),
]

# Unprefixed raw variables of every wave (the anxiety item is added per wave).
WAVE_VARIABLES = [
    "hrpid",
    "ppid",
    "ind5mus_xw",
    "indinui_lw",
    "intdaty_dv",
    "istrtdat",
    "age_dv",
    "sex_dv",
    "ethn_dv",
    "gor_dv",
    "urban_dv",
    "hhtype_dv",
    "hhsize",
    "nchild_dv",
    "jbft_dv",
    "jbnssec_dv",
    "jbhrs",
    "fimnnet_dv",
    "sf12pcs_dv",
    "scghq1_dv",
]

# Variables that are never code-decoded: the start time and the partner's id.
NOT_CODED = {"istrtdat", "ppid"}

# Region codes 1-9 are in England; the others name their country.
COUNTRY_OF_REGION = {
    **{float(k): "England" for k in range(1, 10)},
    10.0: "Wales",
    11.0: "Scotland",
    12.0: "Northern Ireland",
}

# Employment from the full/part-time item; -8 (inapplicable) means not employed.
EMPLOYMENT_LABELS = {1.0: "full_time", 2.0: "part_time", -8.0: "not_employed"}

PANEL_COLUMNS = [
    "participant_id",
    "wave",
    "wave_num",
    "household_reference_id",
    "interview_year",
    "age_years",
    "sex",
    "region",
    "country",
    "net_monthly_income",
    "hours_worked_weekly",
    "physical_health_score",
    "mental_health_score",
    "anxiety_level",
    "individual_crosssectional_weight",
    "individual_longitudinal_weight",
]


def standardize_wave(raw: DataFrame, wave: Wave) -> DataFrame:
    """Strip the wave prefix, take the wave's anxiety item, add wave literals."""
    wanted = [f"{wave.prefix}{v}" for v in WAVE_VARIABLES] + [f"{wave.prefix}{wave.anxiety}"]
    require_columns(raw, ["pidp", *wanted], source=wave.table)
    return raw.select(
        F.lit(wave.letter).alias("wave"),
        F.lit(wave.number).alias("wave_num"),
        F.col("pidp").cast("bigint").alias("pidp"),
        *[F.col(f"{wave.prefix}{v}").alias(v) for v in WAVE_VARIABLES],
        F.col(f"{wave.prefix}{wave.anxiety}").cast("double").alias("anxiety"),
    )


def decode_wave(std: DataFrame) -> DataFrame:
    """Missing codes, NaN and NULL become NULL; other negative incomes stay."""
    codes = list(PANEL_MISSING_CODES)
    out = {}
    for v in [*WAVE_VARIABLES, "anxiety"]:
        if v in NOT_CODED:
            continue
        if v == "hrpid":
            out[v] = F.when(~F.col(v).isin(*[int(c) for c in codes]), F.col(v))
        else:
            out[v] = decode_codes(v, codes)
    out["jbft_raw"] = nan_to_null("jbft_dv")
    return std.withColumns(out)


def earliest_interview(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row with the earliest ``istrtdat`` (equal times are identical rows)."""
    others = [c for c in df.columns if c not in keys and c != "istrtdat"]
    first = [F.min_by(c, "istrtdat").alias(c) for c in others]
    return df.groupBy(*keys).agg(F.min("istrtdat").alias("istrtdat"), *first)


def stack_waves(frames: list[DataFrame]) -> DataFrame:
    """Union by name; columns absent from a wave are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def balanced_panel(df: DataFrame, id_col: str, wave_col: str, n_waves: int) -> DataFrame:
    """Keep ids with a row in all ``n_waves`` waves; the table has one row per id and wave, so rows are counted."""
    everyone = Window.partitionBy(id_col)
    return df.withColumn("__w", F.count(wave_col).over(everyone)).where(F.col("__w") == n_waves).drop("__w")


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region label per wave and code from the codebook (one row per region code and wave)."""
    cb = read_table(spark, data_dir, "codebook", ["source", "wave", "variable", "code", "code_label"])
    return (
        cb.where(
            (F.col("source") == "ukhls")
            & F.col("code").isNotNull()
            & (F.col("variable") == F.concat(F.col("wave"), F.lit("_gor_dv")))
            & (F.col("code") > 0)
        )
        .select(F.upper("wave").alias("wave"), F.col("code").alias("gor_code"), F.col("code_label").alias("region"))
        .dropDuplicates(["wave", "gor_code"])
    )


def decoded_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """All waves standardised and decoded, every raw row kept (before de-duplication)."""
    frames = [decode_wave(standardize_wave(read_table(spark, data_dir, w.table), w)) for w in WAVES]
    return stack_waves(frames)


def panel_rows(decoded: DataFrame, labels: DataFrame) -> DataFrame:
    """Analysis names for decoded wave rows, with region and country labels."""
    country = F.try_element_at(
        F.create_map(*[x for k, v in COUNTRY_OF_REGION.items() for x in (F.lit(k), F.lit(v))]), F.col("gor_dv")
    )
    employment = F.try_element_at(
        F.create_map(*[x for k, v in EMPLOYMENT_LABELS.items() for x in (F.lit(k), F.lit(v))]), F.col("jbft_raw")
    )
    named = decoded.select(
        F.col("pidp").alias("participant_id"),
        "wave",
        "wave_num",
        F.col("hrpid").cast("bigint").alias("household_reference_id"),
        F.col("intdaty_dv").cast("int").alias("interview_year"),
        F.col("age_dv").alias("age_years"),
        F.when(F.col("sex_dv") == 1, F.lit("male")).when(F.col("sex_dv") == 2, F.lit("female")).alias("sex"),
        F.col("gor_dv"),
        country.alias("country"),
        F.col("fimnnet_dv").alias("net_monthly_income"),
        F.col("jbhrs").alias("hours_worked_weekly"),
        F.col("sf12pcs_dv").alias("physical_health_score"),
        F.col("scghq1_dv").alias("mental_health_score"),
        F.col("anxiety").alias("anxiety_level"),
        F.col("ind5mus_xw").alias("individual_crosssectional_weight"),
        F.col("indinui_lw").alias("individual_longitudinal_weight"),
        F.col("istrtdat").alias("interview_start"),
        employment.alias("employment"),
    )
    joined = named.join(
        F.broadcast(labels),
        (named["wave"] == labels["wave"]) & (named["gor_dv"] == labels["gor_code"]),
        "left",
    ).drop(labels["wave"])
    return joined.drop("gor_dv", "gor_code")


def panel_frame(spark: SparkSession, data_dir: str, balanced: bool = True) -> DataFrame:
    """Wide panel: one interview per participant and wave, with employment and start time kept."""
    decoded = earliest_interview(decoded_waves(spark, data_dir), ["pidp", "wave"])
    if balanced:
        decoded = balanced_panel(decoded, "pidp", "wave", len(WAVES))
    return panel_rows(decoded, region_labels(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked balanced panel: one decoded row per participant and wave."""
    return panel_frame(spark, data_dir).select(*PANEL_COLUMNS)


def run_panel_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the decoded wave tables before balancing, then the balanced panel partitioned by wave."""
    base = out_dir.rstrip("/")
    waves = earliest_interview(decoded_waves(spark, data_dir), ["pidp", "wave"])
    waves_path = write_by_wave(waves, f"{base}/model_ready/panel_waves")
    written = spark.read.parquet(waves_path)
    balanced = panel_rows(balanced_panel(written, "pidp", "wave", len(WAVES)), region_labels(spark, data_dir))
    panel_path = write_by_wave(balanced.select(*PANEL_COLUMNS), f"{base}/analysis_ready/panel")
    return {"waves": waves_path, "panel": panel_path}



def _dec(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR {x} IN (-9, -8, -7, -2, -1) THEN NULL ELSE {x} END"


def _wave_sql(w: Wave) -> str:
    p = w.prefix
    return f"""
SELECT '{w.letter}' AS wave, {w.number} AS wave_num, pidp,
  CASE WHEN {p}hrpid IN (-9, -8, -7, -2, -1) THEN NULL ELSE {p}hrpid END AS household_reference_id,
  CAST({_dec(p + 'intdaty_dv')} AS INTEGER) AS interview_year,
  {_dec(p + 'age_dv')} AS age_years,
  CASE {p}sex_dv WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
  {_dec(p + 'gor_dv')} AS gor,
  {_dec(p + 'fimnnet_dv')} AS net_monthly_income,
  {_dec(p + 'jbhrs')} AS hours_worked_weekly,
  {_dec(p + 'sf12pcs_dv')} AS physical_health_score,
  {_dec(p + 'scghq1_dv')} AS mental_health_score,
  {_dec(p + w.anxiety)} AS anxiety_level,
  {_dec(p + 'ind5mus_xw')} AS individual_crosssectional_weight,
  {_dec(p + 'indinui_lw')} AS individual_longitudinal_weight,
  {p}istrtdat AS interview_start,
  CASE WHEN isnan({p}jbft_dv) THEN NULL ELSE {p}jbft_dv END AS jbft_raw
FROM {w.table}
QUALIFY row_number() OVER (PARTITION BY pidp ORDER BY {p}istrtdat) = 1"""


# The balanced panel in SQL, shared by the reference queries of the panel tables.
PANEL_SQL = (
    "waves AS ("
    + " UNION ALL ".join(_wave_sql(w) for w in WAVES)
    + """
),
balanced AS (SELECT pidp FROM waves GROUP BY pidp HAVING count(DISTINCT wave) = 3),
panel AS (
  SELECT w.pidp AS participant_id, w.wave, w.wave_num, w.household_reference_id, w.interview_year,
    w.age_years, w.sex, cb.code_label AS region,
    CASE WHEN w.gor BETWEEN 1 AND 9 THEN 'England' WHEN w.gor = 10 THEN 'Wales'
         WHEN w.gor = 11 THEN 'Scotland' WHEN w.gor = 12 THEN 'Northern Ireland' END AS country,
    w.net_monthly_income, w.hours_worked_weekly, w.physical_health_score, w.mental_health_score,
    w.anxiety_level, w.individual_crosssectional_weight, w.individual_longitudinal_weight,
    w.interview_start, w.jbft_raw
  FROM waves w
  LEFT JOIN (SELECT DISTINCT wave, code, code_label FROM codebook
             WHERE source = 'ukhls' AND variable = wave || '_gor_dv' AND code > 0) cb
    ON cb.wave = lower(w.wave) AND cb.code = w.gor
  WHERE w.pidp IN (SELECT pidp FROM balanced)
)
"""
)

BUILD_PANEL_SQL = "WITH " + PANEL_SQL + "SELECT " + ", ".join(PANEL_COLUMNS) + " FROM panel"
