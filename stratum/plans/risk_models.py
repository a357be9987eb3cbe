"""Risk classifiers for any gambling risk: split, weights, fits, scoring, cross-validation, explanations.

Eligible rows are harmonised cross-section respondents with a known
severity score; the label is severity > 0. Features are sex, age band and
income quintile (harmonised) and distress (GHQ-12 >= 4 'yes', lower 'no',
unknown 'missing'), one-hot encoded with the first sorted level of the
training rows dropped.

Fitted models and held-out scores are saved under the session's shared
checkpoint folder (``spark.checkpoint.dir``), and kept in memory for the
rest of the session so that evaluation and explanation jobs reuse one fit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.harmonise import AGE_BAND_LEVELS, MISSING, QUINTILE_LEVELS
from ..operators import evaluate as ev
from ..operators import explain as ex
from ..operators import models as md
from ..sources.io import _fs, shared_dir, table_path, write_parquet
from .cross_section import decoded_cross_section
from .harmonised import harmonise_cross_section

CATEGORICAL = ["sex_harmonised", "age_group_harmonised", "income_quintile_harmonised", "distress"]
LABEL = "any_risk"
ID = "participant_id"
HOLDOUT_SHARE = 0.3
SPLIT_SEED = 42
FOLD_SEED = 7

_FITS: dict[tuple, object] = {}


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible respondents with the label and the four categorical features."""
    h = harmonise_cross_section(decoded_cross_section(spark, data_dir)).where(F.col("pgsi_score").isNotNull())
    distress = (
        F.when(F.col("ghq12_score") >= 4, F.lit("yes")).when(F.col("ghq12_score").isNotNull(), F.lit("no")).otherwise(F.lit(MISSING))
    )
    return h.select(
        ID,
        (F.col("pgsi_score") > 0).cast("int").alias(LABEL),
        "sex_harmonised",
        "age_group_harmonised",
        "income_quintile_harmonised",
        distress.alias("distress"),
    )


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.stratified_split(model_frame(spark, data_dir), LABEL, ID, HOLDOUT_SHARE, SPLIT_SEED)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible respondent's label and split; exactly 30% (rounded) of each class is held out."""
    return split_frame(spark, data_dir).select(ID, LABEL, "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class over all eligible rows: n, balanced weight and negatives-to-positives ratio."""
    return md.class_weights(model_frame(spark, data_dir), LABEL)


def training_levels(train: DataFrame) -> dict[str, list[str]]:
    """Levels of each categorical feature among the training rows (one aggregation; bounded level sets)."""
    row = train.agg(*[F.collect_set(c).alias(c) for c in CATEGORICAL]).first()
    return {c: list(row[c]) for c in CATEGORICAL}


class Prepared:
    """A split frame with its one-hot columns, fixed by the training rows' levels."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        split = split_frame(spark, data_dir).persist()
        levels = training_levels(split.where(F.col("split") == "train"))
        self.columns = md.one_hot_columns(levels)
        self.features = [n for n, _ in self.columns]
        self.frame = split.withColumns({n: e for n, e in self.columns})
        self.train = self.frame.where(F.col("split") == "train")
        self.test = self.frame.where(F.col("split") == "test")


def _key(spark: SparkSession, data_dir: str, kind: str) -> tuple:
    """Names the data as it is now: other files, or changed ones, make another key."""
    fs, path = _fs(spark, table_path(data_dir, "hse_respondents"))
    files = tuple((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return (spark.sparkContext.applicationId, files, kind)


def prepared(spark: SparkSession, data_dir: str) -> Prepared:
    key = _key(spark, data_dir, "prepared")
    if key not in _FITS:
        _FITS[key] = Prepared(spark, data_dir)
    return _FITS[key]


def _save(model, spark: SparkSession, name: str) -> str:
    path = f"{shared_dir(spark)}/models/{name}-{uuid.uuid4().hex[:10]}"
    model.save(path)
    return path


def fitted(spark: SparkSession, data_dir: str, kind: str):
    """The fitted model of a kind ('logistic', 'random_forest' or a boosting preset) and its saved path."""
    key = _key(spark, data_dir, kind)
    if key not in _FITS:
        p = prepared(spark, data_dir)
        if kind == "logistic":
            model = md.fit_logistic(p.train, p.features, LABEL)
        elif kind == "random_forest":
            model = md.fit_random_forest(p.train, p.features, LABEL, seed=SPLIT_SEED)
        else:
            model = md.fit_boosted_trees(p.train, p.features, LABEL, kind, seed=SPLIT_SEED)
        _FITS[key] = (model, _save(model, spark, kind))
    return _FITS[key]


def fit_together(spark: SparkSession, data_dir: str, kinds: Iterable[str]) -> None:
    """Fit several kinds at the same time: boosting runs thousands of short jobs one after another, which leaves cores free."""
    prepared(spark, data_dir)
    fit = inheritable_thread_target(spark)(lambda kind: fitted(spark, data_dir, kind))
    with ThreadPoolExecutor() as pool:
        list(pool.map(fit, kinds))


def held_out_scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    p = prepared(spark, data_dir)
    model, _ = fitted(spark, data_dir, kind)
    scored = md.score(model, p.test, p.features)
    return scored.select(ID, F.col(LABEL).alias("y_true"), "score", "y_pred")


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the training rows; scores of the held-out respondents."""
    p = prepared(spark, data_dir)
    fitted(spark, data_dir, "logistic")
    key = _key(spark, data_dir, "logistic_split_saved")
    if key not in _FITS:
        _FITS[key] = write_parquet(p.frame.select(ID, LABEL, "split"), f"{shared_dir(spark)}/models/logistic-split-{uuid.uuid4().hex[:10]}")
    return held_out_scores(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest; scores of the held-out respondents."""
    return held_out_scores(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees in two presets; scores of the held-out respondents per preset."""
    fit_together(spark, data_dir, md.BOOSTING_PRESETS)
    parts = [held_out_scores(spark, data_dir, preset).withColumn("preset", F.lit(preset)) for preset in md.BOOSTING_PRESETS]
    out = parts[0].unionByName(parts[1])
    return out.select("preset", ID, "y_true", "score", "y_pred")


def score_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model applied to every eligible respondent, training and held-out alike."""
    p = prepared(spark, data_dir)
    model, _ = fitted(spark, data_dir, "logistic")
    return md.score(model, p.frame, p.features).select(ID, "score", "y_pred")


# Profile grid of the scenario table: every sex, age band, income quintile and distress level.
SCENARIO_LEVELS = {
    "sex": ["male", "female"],
    "age_band": [*AGE_BAND_LEVELS, MISSING],
    "income_quintile": [*QUINTILE_LEVELS, MISSING],
    "distress": ["yes", "no", MISSING],
}


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probability for every profile and for the same profile with the other sex."""
    p = prepared(spark, data_dir)
    model, _ = fitted(spark, data_dir, "logistic")
    rows = [
        (s, a, i, d)
        for s in SCENARIO_LEVELS["sex"]
        for a in SCENARIO_LEVELS["age_band"]
        for i in SCENARIO_LEVELS["income_quintile"]
        for d in SCENARIO_LEVELS["distress"]
    ]
    grid = spark.createDataFrame(rows, "sex string, age_band string, income_quintile string, distress string")
    flipped = F.when(F.col("sex") == "male", F.lit("female")).otherwise(F.lit("male"))

    def scored(sex_col):
        d = grid.withColumns(
            {
                "sex_harmonised": sex_col,
                "age_group_harmonised": F.col("age_band"),
                "income_quintile_harmonised": F.col("income_quintile"),
            }
        ).withColumns({n: e for n, e in p.columns})
        return md.score(model, d, p.features)

    base = scored(F.col("sex")).select("sex", "age_band", "income_quintile", "distress", "score")
    flip = scored(flipped).select("sex", "age_band", "income_quintile", "distress", F.col("score").alias("score_flipped"))
    out = base.join(flip, ["sex", "age_band", "income_quintile", "distress"])
    return out.withColumn("diff", F.col("score_flipped") - F.col("score"))


def cross_validate_risk_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stratified k-fold cross-validation of the logistic model: AUC and average precision per fold."""
    frame = model_frame(spark, data_dir)
    folded = md.stratified_folds(frame, LABEL, ID, k, FOLD_SEED).persist()
    results = []
    for fold in range(1, k + 1):
        train = folded.where(F.col("fold") != fold)
        test = folded.where(F.col("fold") == fold)
        cols = md.one_hot_columns(training_levels(train))
        feats = [n for n, _ in cols]
        model = md.fit_logistic(train.withColumns(dict(cols)), feats, LABEL)
        scored = md.score(model, test.withColumns(dict(cols)), feats).withColumn("fold", F.lit(fold))
        results.append(scored.select("fold", F.col(LABEL).alias("y_true"), "score"))
    allf = results[0]
    for r in results[1:]:
        allf = allf.unionByName(r)
    allf = allf.persist()
    auc = ev.roc_auc(allf, ["fold"]).select("fold", "auc")
    ap = ev.average_precision(allf, ["fold"])
    n = allf.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"))
    return n.join(auc, "fold").join(ap, "fold").select(F.col("fold").cast("int"), "n_rows", "auc", "average_precision")


MODEL_KINDS = {"logistic": "logistic", "random_forest": "random_forest", "boosted_depth4": "boosted_depth4", "boosted_leaves31": "boosted_leaves31"}


def compare_risk_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of the logistic, forest and two boosted models on one split; scores are kept."""
    fit_together(spark, data_dir, MODEL_KINDS.values())
    parts = [held_out_scores(spark, data_dir, kind).withColumn("model", F.lit(name)) for name, kind in MODEL_KINDS.items()]
    scores = parts[0]
    for q in parts[1:]:
        scores = scores.unionByName(q)
    key = _key(spark, data_dir, "compared_scores")
    if key not in _FITS:
        _FITS[key] = write_parquet(scores, f"{shared_dir(spark)}/scores/held-out-{uuid.uuid4().hex[:10]}")
    kept = spark.read.parquet(_FITS[key])
    auc = ev.roc_auc(kept, ["model"])
    return auc.select("model", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc")


def explain_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out respondent and feature: coefficient x (value - training mean), in log-odds."""
    p = prepared(spark, data_dir)
    model, _ = fitted(spark, data_dir, "logistic")
    means_row = p.train.agg(*[F.avg(f).alias(f) for f in p.features]).first()
    means = {f: float(means_row[f]) for f in p.features}
    coefs = [float(c) for c in model.coefficients.toArray()]
    out = ex.linear_contributions(p.test.select(ID, *p.features), p.features, coefs, means)
    return out.select(ID, "feature", "value", "shap")


def _forest_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    """The forest's interactions for each profile of held-out respondents, with their number ``n``; and its expected output.

    Respondents with equal features have equal attributions, so tables over
    respondents are made from this one. It is saved once and reused.
    """
    key = _key(spark, data_dir, "forest_interactions")
    if key not in _FITS:
        p = prepared(spark, data_dir)
        model, path = fitted(spark, data_dir, "random_forest")
        leaves = ex.forest_leaves(spark, path)
        profiles = p.test.groupBy(*CATEGORICAL, *p.features).agg(F.count(F.lit(1)).alias("n"))
        profiles = md.score(model, profiles, p.features).select(*CATEGORICAL, *p.features, "n", "score")
        spread = profiles.repartition(spark.sparkContext.defaultParallelism, *CATEGORICAL)
        found = ex.forest_interactions(spread, p.features, leaves)
        _FITS[key] = (write_parquet(found, f"{shared_dir(spark)}/shap/forest-{uuid.uuid4().hex[:10]}"), leaves.expected)
    saved, expected = _FITS[key]
    return spark.read.parquet(saved), expected


def _profile_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley value (``shap``) and 0/1 ``value`` of each feature, for each profile."""
    found, _ = _forest_profiles(spark, data_dir)
    levels = F.array(*[F.concat(F.lit(f"{c}_"), F.col(c)) for c in CATEGORICAL])
    return (
        found.groupBy(*CATEGORICAL, "n", F.col("feature_a").alias("feature")).agg(F.sum("interaction").alias("shap"))
        .withColumn("value", F.array_contains(levels, F.col("feature")).cast("double"))
    )


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact path-dependent Shapley values of the forest's probability per held-out respondent and feature."""
    shap = _profile_attributions(spark, data_dir)
    _, base = _forest_profiles(spark, data_dir)
    respondents = prepared(spark, data_dir).test.select(ID, *CATEGORICAL)
    return respondents.join(F.broadcast(shap), CATEGORICAL).select(ID, "feature", "shap", F.lit(base).alias("base_value"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature, ranked, overall and per sex."""
    scopes = F.explode(F.array(F.lit("all"), F.col("sex_harmonised"))).alias("scope")
    scoped = _profile_attributions(spark, data_dir).select("feature", "shap", "n", scopes).where(F.col("scope").isin("all", "male", "female"))
    agg = scoped.groupBy("scope", "feature").agg((F.sum(F.abs("shap") * F.col("n")) / F.sum("n")).alias("mean_abs_shap"))
    w = Window.partitionBy("scope").orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def shap_top_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each held-out respondent's k features with the largest absolute attribution."""
    w = Window.partitionBy(*CATEGORICAL).orderBy(F.abs("shap").desc(), F.col("feature"))
    ranked = _profile_attributions(spark, data_dir).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    respondents = prepared(spark, data_dir).test.select(ID, *CATEGORICAL)
    return respondents.join(F.broadcast(ranked), CATEGORICAL).select(ID, "rank", "feature", "shap")


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean attribution of each feature by its value and the respondent's sex."""
    d = _profile_attributions(spark, data_dir)
    mean = (F.sum(F.col("shap") * F.col("n")) / F.sum("n")).alias("mean_shap")
    return d.groupBy("feature", "value", F.col("sex_harmonised").alias("sex")).agg(F.sum("n").alias("n"), mean)


def shap_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band: the mean over features of the absolute band-mean attribution."""
    d = _profile_attributions(spark, data_dir)
    mean = F.sum(F.col("shap") * F.col("n")) / F.sum("n")
    per = d.groupBy(F.col("age_group_harmonised").alias("age_band"), "feature").agg(mean.alias("__m"), F.sum("n").alias("__n"))
    return per.groupBy("age_band").agg(F.max("__n").alias("n"), F.avg(F.abs("__m")).alias("group_score"))


def run_interaction_summary_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the mean absolute interaction of each feature pair over all held-out respondents."""
    found, _ = _forest_profiles(spark, data_dir)
    mean = F.sum(F.abs("interaction") * F.col("n")) / F.sum("n")
    summary = found.groupBy("feature_a", "feature_b").agg(mean.alias("mean_abs_interaction"))
    return write_parquet(summary, f"{out_dir.rstrip('/')}/interaction_summary")


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise interactions of the forest's features for each profile; their summary over respondents is written as well."""
    run_interaction_summary_job(spark, data_dir, f"{shared_dir(spark)}/shap")
    found, base = _forest_profiles(spark, data_dir)
    names = dict(zip(CATEGORICAL, ["sex", "age_group", "income_quintile", "distress"]))
    return found.select(
        *(F.col(c).alias(name) for c, name in names.items()), "feature_a", "feature_b", "n", "interaction", F.lit(base).alias("base_value"), "score"
    )
