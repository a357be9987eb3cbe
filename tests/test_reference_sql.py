"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_matches_sql

CASES = [
    ("cross_section", "build_cross_section", "BUILD_CROSS_SECTION_SQL", "participant_id"),
    ("cross_section_tables", "distress_mean_ci", "DISTRESS_MEAN_CI_SQL", "survey_year,pgsi_3cat,sex"),
    ("cross_section_tables", "level_frequencies", "LEVEL_FREQUENCIES_SQL", "variable,level"),
    ("cross_section_tables", "sample_profile", "SAMPLE_PROFILE_SQL", "variable,level"),
    ("cross_section_tables", "score_histogram", "SCORE_HISTOGRAM_SQL", "score"),
    ("cross_section_tables", "risk_by_income_crosstab", "RISK_BY_INCOME_CROSSTAB_SQL", "income_group,pgsi_category"),
    ("cross_section_tables", "risk_band_by_sex_grid", "RISK_BAND_BY_SEX_GRID_SQL", "pgsi_category"),
    ("cross_section_tables", "describe_scores", "DESCRIBE_SCORES_SQL", "sex,variable"),
    ("cross_section_tables", "box_summary", "BOX_SUMMARY_SQL", "pgsi_category"),
    ("cross_section_tables", "missing_patterns", "MISSING_PATTERNS_SQL", "ghq12_missing,pgsi_missing,income_missing,bmi_missing"),
    ("cross_section_tables", "headline_kpis", "HEADLINE_KPIS_SQL", ""),
    ("cross_section_tables", "weighted_risk_prevalence", "WEIGHTED_RISK_PREVALENCE_SQL", "sex,survey_year"),
    ("cross_section_tables", "dashboard_group_estimate", "DASHBOARD_GROUP_ESTIMATE_SQL", "pgsi_category,sex"),
    ("cross_section_tables", "consistency_check", "CONSISTENCY_CHECK_SQL", "rule"),
    ("panel", "build_panel", "BUILD_PANEL_SQL", "participant_id,wave"),
    ("panel_tables", "balanced_panel_members", "BALANCED_PANEL_MEMBERS_SQL", "participant_id"),
    ("panel_tables", "export_wave_summary", "EXPORT_WAVE_SUMMARY_SQL", "wave,variable"),
    ("panel_tables", "export_health_correlations", "EXPORT_HEALTH_CORRELATIONS_SQL", "var_a,var_b"),
    ("panel_tables", "strong_correlations", "STRONG_CORRELATIONS_SQL", "var_a,var_b"),
    ("panel_tables", "weighted_distress_by_region", "WEIGHTED_DISTRESS_BY_REGION_SQL", "wave,region"),
    ("panel_tables", "group_mean_share", "GROUP_MEAN_SHARE_SQL", "region"),
    ("panel_tables", "minmax_scaled_health", "MINMAX_SCALED_HEALTH_SQL", "participant_id,wave"),
    ("panel_tables", "income_quintiles", "INCOME_QUINTILES_SQL", "quintile"),
    ("panel_tables", "mad_outliers", "MAD_OUTLIERS_SQL", "variable"),
    ("panel_tables", "distress_density", "DISTRESS_DENSITY_SQL", "wave,x"),
    ("published", "published_participation", "PUBLISHED_PARTICIPATION_SQL", "survey_year,group_clean"),
    ("published", "published_activities", "PUBLISHED_ACTIVITIES_SQL", "survey_year,activity"),
    ("published", "published_reasons", "PUBLISHED_REASONS_SQL", "survey_year,reason"),
    ("published", "published_feelings", "PUBLISHED_FEELINGS_SQL", "survey_year,feeling_score"),
    ("published", "lottery_exclusion_gap", "LOTTERY_EXCLUSION_GAP_SQL", "survey_year,group_clean"),
    ("published", "top_activities", "TOP_ACTIVITIES_SQL", "survey_year,rank"),
    ("harmonised", "build_harmonised", "BUILD_HARMONISED_SQL", "global_id,wave"),
    ("harmonised", "distinct_levels", "DISTINCT_LEVELS_SQL", "dataset,variable,level"),
    ("harmonised", "distress_zscores", "DISTRESS_ZSCORES_SQL", "global_id,wave"),
    ("harmonised", "drop_missing_categories", "DROP_MISSING_CATEGORIES_SQL", "global_id,wave"),
    ("risk_evaluation", "confusion_matrix", "CONFUSION_MATRIX_SQL", "model"),
    ("risk_evaluation", "classification_report", "CLASSIFICATION_REPORT_SQL", "model,label"),
    ("risk_evaluation", "roc_curve", "ROC_CURVE_SQL", "model,threshold"),
    ("risk_evaluation", "roc_auc", "ROC_AUC_SQL", "model"),
    ("risk_evaluation", "pr_curve", "PR_CURVE_SQL", "model,threshold"),
    ("risk_evaluation", "average_precision", "AVERAGE_PRECISION_SQL", "model"),
    ("risk_evaluation", "threshold_sweep", "THRESHOLD_SWEEP_SQL", "model,threshold"),
    ("risk_evaluation", "calibration_curve", "CALIBRATION_CURVE_SQL", "model,bin"),
    ("risk_evaluation", "brier_score", "BRIER_SCORE_SQL", "model,group_value"),
    ("risk_evaluation", "subgroup_recall", "SUBGROUP_RECALL_SQL", "model,attribute,group_value"),
    ("risk_evaluation", "audit_risk_model", "AUDIT_RISK_MODEL_SQL", "model,attribute,group_value"),
    ("risk_evaluation", "fairness_gaps", "FAIRNESS_GAPS_SQL", "model,attribute,metric"),
    ("group_tables", "weighted_level_frequencies", "WEIGHTED_LEVEL_FREQUENCIES_SQL", "variable,level"),
    ("group_tables", "panel_transition_table", "PANEL_TRANSITION_TABLE_SQL", "wave_from,band_from,band_to"),
    ("group_tables", "subgroup_calibration", "SUBGROUP_CALIBRATION_SQL", "model,attribute,group_value,bin"),
    ("quality", "missing_summary", "MISSING_SUMMARY_SQL", "column_name"),
    ("quality", "duplicate_report", "DUPLICATE_REPORT_SQL", "table_name"),
    ("quality", "domain_violations", "DOMAIN_VIOLATIONS_SQL", "column_name"),
    ("item_scores", "build_cross_section_from_items", "BUILD_CROSS_SECTION_FROM_ITEMS_SQL", "participant_id"),
]

STREAM_CASES = [
    ("score_monitor", "stream_score_monitor", "STREAM_SCORE_MONITOR_SQL", "model,day"),
    ("wave_ingest", "stream_wave_ingest", "STREAM_WAVE_INGEST_SQL", "participant_id,wave"),
]


def _run(spark, directory, package, module, fn, sql, keys):
    mod = importlib.import_module(f"stratum.{package}.{module}")
    df = getattr(mod, fn)(spark, directory)
    assert_matches_sql(df, getattr(mod, sql), directory, [k for k in keys.split(",") if k])


@pytest.mark.parametrize("module,fn,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, module, fn, sql, keys):
    _run(spark, data_dir, "plans", module, fn, sql, keys)


@pytest.mark.parametrize("module,fn,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, fn, sql, keys):
    _run(spark, odd_dir, "plans", module, fn, sql, keys)


@pytest.mark.parametrize("module,fn,sql,keys", STREAM_CASES, ids=[c[1] for c in STREAM_CASES])
def test_streams_match_reference_sql(spark, data_dir, module, fn, sql, keys):
    _run(spark, data_dir, "streaming", module, fn, sql, keys)
