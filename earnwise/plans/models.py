"""Tree models on the holdout feature table: fit, validate, tune and compare.

Train rows of the holdout feature table are split by a hash of instance (seed 42, a quarter to
validation); rows without income are neither fitted nor scored. Missing features are placed below
the fit part's minimum so that trees rank them lowest. Training data is hash-partitioned by
instance and cached, so a fit does not depend on input order or partitioning and every tree level
reads it from memory.

Model metrics that come per round (learning curves) are small lists returned by MLlib; the rows
they make are bounded by the number of rounds, not by the data.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.functions.hashing import unit_hash
from earnwise.operators import encoding, fills
from earnwise.operators.rows import assign_folds, train_validation_split
from earnwise.plans.baseline import regression_errors
from earnwise.plans.presets import (
    HOLDOUT_FEATURES,
    clean_holdout,
    feature_table_holdout,
    holdout_lookup,
    save_rejects,
)
from earnwise.schema import ENCODED_COLUMNS, KEY, LABEL, ORIGIN
from earnwise.session import scratch_folder, training_partitions
from earnwise.sources import csv_sink
from earnwise.sources.csv_files import read_survey_csv
from earnwise.sources.survey import read_grid, read_pair

log = logging.getLogger(__name__)

SPLIT_SEED = 42
VALIDATION_FRACTION = 0.25
CURVE_PERIOD = 75
# Memory for split statistics per pass; more lets deep levels be grown in fewer passes over the data.
NODE_STATS_MB = 1024


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings, by default the full ones."""

    rounds: int = 3000
    depth: int = 10
    rate: float = 0.1
    seed: int = 23
    max_bins: int = 32
    subsample: float = 1.0


# A short trial fit; the jobs over a folder take it unless they are given other settings.
TRIAL = TreeSettings(rounds=20, depth=5)
PATIENCE = 100


def gbt(settings: TreeSettings, label: str = LABEL) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol=label,
        maxIter=settings.rounds,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        seed=settings.seed,
        maxBins=settings.max_bins,
        subsamplingRate=settings.subsample,
        lossType="squared",
        maxMemoryInMB=NODE_STATS_MB,
    )


def _partitions(df: DataFrame, rows: int | None = None) -> int:
    """Partitions for cached model input of ``rows`` rows (counted when not given)."""
    return training_partitions(df.count() if rows is None else rows)


@dataclass
class Parts:
    """Assembled fit and validation rows (``instance``, ``income``, ``features``) and the fill."""

    fit: DataFrame
    validation: DataFrame
    below_min: dict
    features: list[str]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Any frame with the feature columns, with missing values filled and a vector assembled."""
        filled = fills.fill_below(df, self.below_min)
        return VectorAssembler(inputCols=self.features, outputCol="features", handleInvalid="keep").transform(filled)

    def release(self) -> None:
        self.fit.unpersist()
        self.validation.unpersist()


def split_labelled(features: DataFrame, seed: int = SPLIT_SEED, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Labelled train rows of a feature table with their ``part``."""
    train = features.where((F.col(ORIGIN) == "train") & F.col(LABEL).isNotNull())
    return train_validation_split(train, seed, fraction)


def make_parts(split: DataFrame, feature_cols: list[str] = HOLDOUT_FEATURES, extra: list[str] = ()) -> Parts:
    """Fill missing features below the fit-part minimum, assemble and cache both parts.

    The split rows are cached while the minimums are taken and both parts are built, so the
    cleaning and encoding behind them run once.
    """
    split = split.persist()
    try:
        fit_rows = split.where(F.col("part") == "fit")
        stats = fit_rows.agg(
            F.count(F.lit(1)).alias("__rows"), *[F.min(F.col(c).cast("double")).alias(c) for c in feature_cols]
        ).first()
        below = {c: (None if stats[c] is None else float(stats[c]) - 1.0) for c in feature_cols}
        parts = Parts(None, None, below, feature_cols)
        cols = [KEY, LABEL, "features", *extra]
        n = training_partitions(int(stats["__rows"]))
        # Hashing on the key and every model column is deterministic and spreads a hot instance.
        spread_on = [KEY, LABEL, *feature_cols]
        fit = parts.assemble(fit_rows).repartition(n, *spread_on).sortWithinPartitions(*spread_on).select(*cols).persist()
        valid = parts.assemble(split.where(F.col("part") == "validation")).repartition(n, *spread_on).sortWithinPartitions(*spread_on).select(*cols).persist()
        fit.count()
        valid.count()
    finally:
        split.unpersist()
    parts.fit, parts.validation = fit, valid
    return parts


def holdout_split(spark: SparkSession, folder: str, carry: list[str] = ()) -> DataFrame:
    """Labelled train rows of the holdout feature table, with their fit/validation part.

    The clean text of the columns in ``carry`` is kept beside the features as ``<column>_text``.
    """
    train, score = read_pair(spark, folder)
    cleaned = clean_holdout(train, score).rows.withColumns({f"{c}_text": F.col(c) for c in carry})
    return split_labelled(feature_table_holdout_with(cleaned, [f"{c}_text" for c in carry]))


def feature_table_holdout_with(cleaned: DataFrame, carry: list[str]) -> DataFrame:
    """The holdout feature table, keeping extra columns of the clean rows."""
    if not carry:
        return feature_table_holdout(cleaned)
    lookup = holdout_lookup(cleaned.where(F.col(ORIGIN) == "train"))
    enc = fills.holdout_encode(cleaned, lookup, ENCODED_COLUMNS)
    return enc.select(
        ORIGIN, KEY, *[F.col(c).cast("double").alias(c) for c in HOLDOUT_FEATURES], F.col(LABEL).cast("double"), *carry
    )


def holdout_parts(spark: SparkSession, folder: str, carry: list[str] = ()) -> Parts:
    return make_parts(holdout_split(spark, folder, carry), extra=[f"{c}_text" for c in carry])


# ---------------------------------------------------------------------------------------------
# Single fits.


def gbt_validation_predict(parts: Parts, settings: TreeSettings = TreeSettings(), label: str = LABEL) -> DataFrame:
    """Boosted trees fitted on the fit part; one prediction per labelled validation row."""
    model = gbt(settings, label).fit(parts.fit)
    return model.transform(parts.validation).select(KEY, LABEL, "prediction")


def forest(settings: TreeSettings, trees: int = 50) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=settings.depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
        maxMemoryInMB=NODE_STATS_MB,
    )


def forest_validation_predict(parts: Parts, settings: TreeSettings = TreeSettings(), trees: int = 50) -> DataFrame:
    """A random forest (all features at every split) fitted on the fit part, predicting validation."""
    model = forest(settings, trees).fit(parts.fit)
    return model.transform(parts.validation).select(KEY, LABEL, "prediction")


SUBSAMPLED = TreeSettings(seed=11, subsample=0.8)


def subsampled_boosting(parts: Parts, settings: TreeSettings = SUBSAMPLED) -> DataFrame:
    """Boosted trees each fitted on a random 80% of the fit rows; validation MAE is logged."""
    model = gbt(settings).fit(parts.fit)
    curve = model.evaluateEachIteration(parts.validation, "absolute")
    log.info("subsampled boosting: validation MAE after each round %s", [round(v, 2) for v in curve])
    return model.transform(parts.validation).select(KEY, LABEL, "prediction")


# ---------------------------------------------------------------------------------------------
# Rounds: learning curve and early stopping.


def patience_stop(values: list[float], patience: int) -> tuple[int, int, bool]:
    """Where growth stops under a patience rule.

    ``values[i]`` is the validation error after round ``i``. The best round is the first holding
    the lowest value so far; growth stops after the first round ``i`` with ``i - best == patience``.
    Returns (rounds grown, best round, stopped early).
    """
    best = 0
    for i, v in enumerate(values):
        if v < values[best]:
            best = i
        if i - best == patience:
            return i + 1, best, True
    return len(values), best, False


def learning_curve(parts: Parts, settings: TreeSettings = TreeSettings(), period: int = CURVE_PERIOD) -> DataFrame:
    """Train (learn) and validation (test) MAE and RMSE every ``period`` rounds and at the last."""
    model = gbt(settings).fit(parts.fit)
    rows = []
    for split, df in (("learn", parts.fit), ("test", parts.validation)):
        mae = model.evaluateEachIteration(df, "absolute")
        mse = model.evaluateEachIteration(df, "squared")
        last = len(mae) - 1
        for i in range(len(mae)):
            if i % period == 0 or i == last:
                rows.append((split, i, float(mae[i]), math.sqrt(float(mse[i]))))
    for r in rows:
        log.info("learning curve %s round %d: MAE %.2f RMSE %.2f", *r)
    return parts.fit.sparkSession.createDataFrame(rows, "split string, iteration bigint, mae double, rmse double")


def first_trees(model: GBTRegressionModel, kept: int) -> GBTRegressionModel:
    """The model made of the first ``kept`` trees: the same one that a fit of so many rounds returns."""
    spark = SparkSession.active()
    regression, whole = spark._jvm.org.apache.spark.ml.regression, model._java_obj
    trees = spark.sparkContext._gateway.new_array(regression.DecisionTreeRegressionModel, kept)
    weights = spark.sparkContext._gateway.new_array(spark._jvm.double, kept)
    for i, (tree, weight) in enumerate(zip(whole.trees()[:kept], whole.treeWeights()[:kept])):
        trees[i], weights[i] = tree, weight
    cut = model._copyValues(GBTRegressionModel(regression.GBTRegressionModel(whole.uid(), trees, weights)))
    cut._transfer_params_to_java()
    return cut


@dataclass
class EarlyStop:
    """Where the patience rule stopped, the model up to the best round, and the limit of the last fit."""

    rounds_grown: int
    best_round: int
    best_validation_mae: float
    stopped_early: bool
    model: object
    last_limit: int


def fit_with_early_stopping(parts: Parts, settings: TreeSettings, patience: int = PATIENCE, label: str = LABEL) -> EarlyStop:
    """Grow trees until the validation MAE has not improved for ``patience`` rounds, at most
    ``settings.rounds``, and keep the model of trees 0..best.

    MLlib cannot resume a boosted model, but a longer fit begins with the same trees. So the limit
    starts at a quarter above the patience and doubles until the rule stops within it: the trees grown in
    all stay within a few times those needed, however high the limit is.
    """
    limit = min(settings.rounds, max(patience, 1) + max(patience // 4, 5))
    while True:
        model = gbt(replace(settings, rounds=limit), label).fit(parts.fit)
        curve = [float(v) for v in model.evaluateEachIteration(parts.validation, "absolute")]
        grown, best, stopped = patience_stop(curve, patience)
        if stopped or limit == settings.rounds:
            return EarlyStop(grown, best, curve[best], stopped, first_trees(model, best + 1), limit)
        limit = min(settings.rounds, 2 * limit)


def early_stopping(parts: Parts, settings: TreeSettings = TreeSettings(), patience: int = PATIENCE) -> DataFrame:
    es = fit_with_early_stopping(parts, settings, patience)
    return parts.fit.sparkSession.createDataFrame(
        [(es.rounds_grown, es.best_round, es.best_round + 1, es.best_validation_mae, es.stopped_early)],
        "rounds_grown bigint, best_round bigint, kept_trees bigint, best_validation_mae double, stopped_early boolean",
    )


# ---------------------------------------------------------------------------------------------
# Cross-validation and the depth grid.


def fold_maes(
    rows: DataFrame, settings: TreeSettings, folds: int = 3, seed: str = "folds-42", parallelism: int = 3
) -> list[tuple[int, int, int, float]]:
    """(fold, n_fit, n_eval, mae) for each fold; folds are assigned by a hash of instance.

    Folds are fitted concurrently (``parallelism`` jobs at a time), as MLlib's tuning does: tree
    levels are short jobs, so concurrent fits keep the cluster's cores busy.
    """
    with_fold = assign_folds(rows, folds, seed).persist()

    def one(k: int) -> tuple[int, int, int, float]:
        train = with_fold.where(F.col("fold") != k)
        train = train.repartition(_partitions(train), KEY, LABEL).sortWithinPartitions(KEY, LABEL).persist()
        try:
            model = gbt(settings).fit(train)
            err = regression_errors(model.transform(with_fold.where(F.col("fold") == k)), LABEL, "prediction").first()
            return k, train.count(), int(err["n"]), float(err["mae"])
        finally:
            train.unpersist()

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(one, range(1, folds + 1)))
    finally:
        with_fold.unpersist()


def mean_std(values: list[float]) -> tuple[float, float | None]:
    m = sum(values) / len(values)
    if len(values) < 2:
        return m, None
    return m, math.sqrt(sum((v - m) ** 2 for v in values) / (len(values) - 1))


def cross_validate(parts: Parts, settings: TreeSettings = TreeSettings(), folds: int = 3) -> DataFrame:
    """Three-fold MAE of one setting on the fit part, with the mean and sample deviation."""
    res = fold_maes(parts.fit, settings, folds)
    m, s = mean_std([r[3] for r in res])
    return parts.fit.sparkSession.createDataFrame(
        [(k, nf, ne, mae, m, s) for k, nf, ne, mae in res],
        "fold int, n_fit bigint, n_eval bigint, mae double, mae_mean double, mae_std double",
    )


def depth_grid_search(
    parts: Parts, grid: DataFrame, rounds: int = TreeSettings.rounds, inner_fraction: float = 0.2, inner_seed: int = 0,
    save_to: str | None = None, parallelism: int = 3,
) -> DataFrame:
    """Rank the grid's candidates by MAE on an inner 80/20 split of the fit part, cross-validate
    the winner in three folds and refit it on the whole fit part (saved when ``save_to`` is set).

    The grid is a small parameter table and is read to the driver; the data never is. Candidates
    are fitted ``parallelism`` at a time.
    """
    spark = parts.fit.sparkSession
    inner = parts.fit.withColumn("__u", unit_hash(KEY, inner_seed))
    inner_fit = inner.where(F.col("__u") >= F.lit(inner_fraction)).drop("__u")
    inner_fit = inner_fit.repartition(_partitions(inner_fit), KEY, LABEL).sortWithinPartitions(KEY, LABEL).persist()
    inner_val = inner.where(F.col("__u") < F.lit(inner_fraction)).drop("__u").persist()
    candidates = grid.orderBy("candidate").collect()

    def score(row) -> tuple[int, int, float, float]:
        s = TreeSettings(rounds=rounds, depth=int(row["depth"]), rate=float(row["learning_rate"]))
        model = gbt(s).fit(inner_fit)
        mae = float(regression_errors(model.transform(inner_val), LABEL, "prediction").first()["mae"])
        return int(row["candidate"]), int(row["depth"]), float(row["learning_rate"]), mae

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(score, candidates))
    finally:
        inner_fit.unpersist()
        inner_val.unpersist()
    chosen = min(results, key=lambda r: (r[3], r[0]))
    best = TreeSettings(rounds=rounds, depth=chosen[1], rate=chosen[2])
    cv_m, cv_s = mean_std([r[3] for r in fold_maes(parts.fit, best, parallelism=parallelism)])
    refit = gbt(best).fit(parts.fit)
    if save_to:
        refit.write().save(save_to)
    return spark.createDataFrame(
        [
            (c, d, lr, mae, c == chosen[0], cv_m if c == chosen[0] else None, cv_s if c == chosen[0] else None)
            for c, d, lr, mae in results
        ],
        "candidate bigint, depth bigint, learning_rate double, validation_mae double, chosen boolean, "
        "cv_mae_mean double, cv_mae_std double",
    )


# ---------------------------------------------------------------------------------------------
# Comparisons.


def _errors_row(name_col: str, name: str, scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    return regression_errors(scored, LABEL, prediction).select(F.lit(name).alias(name_col), "n", "mae", "rmse")


def model_compare(parts: Parts, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Validation MAE and RMSE of the mean, profession-mean, boosted-tree and forest predictors."""
    fit, valid = parts.fit, parts.validation
    m = fit.agg(F.avg(LABEL).alias("m")).first()["m"]
    lookup = encoding.Lookup.build(encoding.mean_lookup(fit, ["profession_text"], LABEL, null_as_group=True))
    prof = encoding.attach_lookup(valid, lookup, ["profession_text"], True, {"mean_income": "_mean"}).withColumn(
        "prediction", F.coalesce(F.col("profession_text_mean"), F.lit(m))
    )
    rows = [
        _errors_row("predictor", "mean", valid.withColumn("prediction", F.lit(m).cast("double"))),
        _errors_row("predictor", "profession_mean", prof),
        _errors_row("predictor", "boosted", gbt(settings).fit(fit).transform(valid)),
        _errors_row("predictor", "forest", forest(settings).fit(fit).transform(valid)),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def leakage_check(spark: SparkSession, folder: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Validation error when categories are encoded on all train rows before the split, against
    encoding on the fit part only (validation values unseen in the fit part become null)."""
    train, score = read_pair(spark, folder)
    cleaned = clean_holdout(train, score).rows
    clean_train = train_validation_split(cleaned.where(F.col(ORIGIN) == "train"), SPLIT_SEED, VALIDATION_FRACTION)
    out = []
    for variant in ("before_split", "after_split"):
        source = clean_train if variant == "before_split" else clean_train.where(F.col("part") == "fit")
        lookup = holdout_lookup(source)
        feats = feature_table_holdout(clean_train.drop("part"), lookup)
        parts = make_parts(split_labelled(feats))
        scored = gbt(settings).fit(parts.fit).transform(parts.validation)
        out.append(
            regression_errors(scored, LABEL, "prediction").select(
                F.lit(variant).alias("variant"), F.col("n").alias("n_validation"), "mae", "rmse"
            )
        )
    return out[0].unionByName(out[1])


def log_vs_raw_label(parts: Parts, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Validation error of trees fitted on raw income and on log income exponentiated back."""
    raw = gbt(settings).fit(parts.fit).transform(parts.validation)
    log_fit = parts.fit.where(F.col(LABEL) > 0).withColumn("log_income", F.ln(LABEL))
    logged = gbt(settings, "log_income").fit(log_fit).transform(parts.validation).withColumn(
        "prediction", F.exp("prediction")
    )
    out = []
    for name, scored in (("raw", raw), ("log", logged)):
        err = F.col(LABEL) - F.col("prediction")
        out.append(
            scored.where(F.col(LABEL).isNotNull()).agg(
                F.lit(name).alias("variant"),
                F.count(F.lit(1)).alias("n"),
                F.avg(F.abs(err)).alias("mae"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.count(F.when(F.col("prediction") < 0, 1)).alias("negative_predictions"),
            )
        )
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------------------------------------
# The holdout job.


def holdout_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: TreeSettings = TreeSettings(),
    patience: int = PATIENCE,
    single_file: bool = False,
) -> DataFrame:
    """Clean, encode, split, fit with early stopping, predict every score row and write the answer
    file keyed by source instance. Returns the file read back as ``(instance, income)``."""
    train, score = read_pair(spark, folder)
    output = output or scratch_folder(spark, "holdout-answers")
    return holdout_answers(train, score, output, settings, patience, single_file)


def holdout_csv_job(
    spark: SparkSession, train_csv: str, score_csv: str, output: str,
    settings: TreeSettings = TreeSettings(), patience: int = PATIENCE, single_file: bool = False,
) -> DataFrame:
    """The holdout job from survey CSV files to the answer CSV."""
    train, score = read_survey_csv(spark, train_csv), read_survey_csv(spark, score_csv)
    return holdout_answers(train.rows, score.rows, output, settings, patience, single_file)


def holdout_answers(
    train: DataFrame, score: DataFrame, output: str, settings: TreeSettings = TreeSettings(),
    patience: int = PATIENCE, single_file: bool = False,
) -> DataFrame:
    """The holdout job on two frames; the answer file goes to ``output`` and is read back."""
    predicted = holdout_predict(train, score, settings, patience)
    csv_sink.write_answers(predicted, KEY, "prediction", output, single_file)
    return csv_sink.read_answers(train.sparkSession, output, "instance", "income")


def holdout_fit(
    train: DataFrame, score: DataFrame, settings: TreeSettings = TreeSettings(), patience: int = PATIENCE,
    carry: list[str] = (),
) -> tuple[GBTRegressionModel, DataFrame]:
    """The model fitted on ``train`` with early stopping, and the assembled rows of ``score``, which keep the
    key and the columns in ``carry``. Fails when no train row has an income."""
    spark = train.sparkSession
    if train.where(F.col(LABEL).isNotNull()).isEmpty():
        raise ValueError("no train row has an income, so there is nothing to fit")
    cleaned = clean_holdout(train, score, carry)
    log.info("holdout: train rows %s", cleaned.report)
    if cleaned.rejects is not None:
        save_rejects(cleaned.rejects, scratch_folder(spark, "unreadable-amounts"))
    feats = feature_table_holdout_with(cleaned.rows, carry)
    parts = make_parts(split_labelled(feats))
    es = fit_with_early_stopping(parts, settings, patience)
    log.info(
        "holdout: grew %d rounds, best round %d with validation MAE %.2f", es.rounds_grown, es.best_round,
        es.best_validation_mae,
    )
    mae = es.model.evaluateEachIteration(parts.validation, "absolute")
    mse = es.model.evaluateEachIteration(parts.validation, "squared")
    for i in range(0, len(mae), CURVE_PERIOD):
        log.info("holdout validation round %d: MAE %.2f RMSE %.2f", i, mae[i], math.sqrt(mse[i]))
    parts.release()
    return es.model, parts.assemble(feats.where(F.col(ORIGIN) == "score"))


def holdout_predict(
    train: DataFrame, score: DataFrame, settings: TreeSettings = TreeSettings(), patience: int = PATIENCE,
    carry: list[str] = (),
) -> DataFrame:
    """The key, the columns in ``carry`` and the prediction of every row of ``score`` (see ``holdout_fit``)."""
    model, rows = holdout_fit(train, score, settings, patience, carry)
    return model.transform(rows).select(KEY, *carry, "prediction")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of survey tables. Their default is a short trial fit; pass ``TreeSettings()`` for a full one.


def gbt_validation_predict_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return gbt_validation_predict(holdout_parts(spark, folder), settings)


def forest_validation_predict_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return forest_validation_predict(holdout_parts(spark, folder), settings)


def subsampled_boosting_job(
    spark: SparkSession, folder: str, settings: TreeSettings = replace(SUBSAMPLED, rounds=TRIAL.rounds, depth=TRIAL.depth)
) -> DataFrame:
    return subsampled_boosting(holdout_parts(spark, folder), settings)


def learning_curve_job(
    spark: SparkSession, folder: str, settings: TreeSettings = replace(TRIAL, rounds=CURVE_PERIOD + 1)
) -> DataFrame:
    """Learning curve of one fit grown past the first logging period."""
    return learning_curve(holdout_parts(spark, folder), settings)


def early_stopping_job(
    spark: SparkSession, folder: str, settings: TreeSettings = replace(TRIAL, rounds=TreeSettings.rounds),
    patience: int = PATIENCE,
) -> DataFrame:
    """Where boosting stops, and its best round, with up to 3000 rounds."""
    return early_stopping(holdout_parts(spark, folder), settings, patience)


def cross_validate_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return cross_validate(holdout_parts(spark, folder), settings)


def depth_grid_search_job(spark: SparkSession, folder: str, rounds: int = 3, save_to: str | None = None) -> DataFrame:
    """Ranks the stored tuning candidates; the winner, refitted, is saved to ``save_to``."""
    save_to = save_to or scratch_folder(spark, "grid-winner")
    ranked = depth_grid_search(holdout_parts(spark, folder), read_grid(spark, folder), rounds, save_to=save_to)
    log.info("depth grid: the winning model is saved in %s", save_to)
    return ranked


def model_compare_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return model_compare(holdout_parts(spark, folder, ["profession"]), settings)


def leakage_check_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return leakage_check(spark, folder, settings)


def log_vs_raw_label_job(spark: SparkSession, folder: str, settings: TreeSettings = TRIAL) -> DataFrame:
    return log_vs_raw_label(holdout_parts(spark, folder), settings)
