"""Unknown income, distress and gambling severity of the cross-section, filled from similar respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.imputation import Gap, fill_from_similar
from .cross_section import build_cross_section

# What donors and recipients have in common, the most important first, and the answer each one is derived from.
ATTRIBUTES = {
    "survey_year": None,
    "sex": None,
    "age_group": None,
    "pgsi_category": "pgsi_score",
    "distress": "ghq12_score",
    "income_group": "income_group",
}


def impute_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent with income, distress and severity, and whose answers stand in for unknown ones.

    Questions that did not apply to a respondent stay unanswered.
    """
    distress = F.col("ghq12_score") >= 4
    applies = {"ghq12_score": F.col("ghq12_reason") != "not_applicable", "pgsi_score": F.col("pgsi_reason") != "not_applicable"}

    def gap(answer: str) -> Gap:
        like = [distress if name == "distress" else F.col(name) for name, source in ATTRIBUTES.items() if source != answer]
        return Gap(like, applies.get(answer))

    answers = ["income_group", "ghq12_score", "pgsi_score"]
    filled = fill_from_similar(build_cross_section(spark, data_dir), "participant_id", {a: gap(a) for a in answers})
    names = {f"donor_{a}": f"{a.split('_')[0]}_donor" for a in answers}
    return filled.withColumnsRenamed(names)
