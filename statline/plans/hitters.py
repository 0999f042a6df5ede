"""Jobs over the hitters tables: season stats, players, clubs and delivered roster files.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``player_seasons.parquet``,
``teams.parquet`` and ``roster_lines.parquet``, and returns a DataFrame. The salary model jobs
follow one chain:

1. **clean**: one row per ``record_id``; salary clipped to quartile fences (lower fence floored
   at 0), then salary and the 16 counts filled with column means (salary's mean taken after
   clipping, so filled salaries are means of clipped ones);
2. **derive**: home runs per at bat, the product of four counts, and its quintile tier;
3. **scale**: the 16 counts and both derived columns standardised (population deviation);
4. **split**: a repeatable 80/20 split by a seeded hash of ``record_id``;
5. **fit**: least squares and a 100-tree forest on the training rows, scored on the test rows.

By default the statistics of every step are fitted on all records before the split, so the
filled salaries are part of both the training and the test rows; the operators accept ``fit_on``
for callers who fit on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.columns import col, one_per_key, present_double
from statline.operators import (
    correlation,
    encoding,
    features,
    forest_depths,
    missing,
    models,
    ordering,
    outliers,
    profile,
)
from statline.functions.quantiles import approx_quantiles
from statline.operators.forests import ForestRegressor
from statline.session import cached, new_path, write_table
from statline.sources import roster
from statline.sources.tables import read_table

KEY = "record_id"
# The 16 season and career counts of a stat row, in table order.
COUNT_COLUMNS = (
    "at_bat", "hits", "hm_run", "runs", "rbi", "walks", "years", "c_at_bat", "c_hits",
    "c_hm_run", "c_runs", "c_rbi", "c_walks", "put_outs", "assists", "errors",
)
TARGET = "salary"
STAT_COLUMNS = COUNT_COLUMNS + (TARGET,)
CATEGORY_COLUMNS = ("league", "division", "new_league", "source")
LEAGUE_COLUMNS = ("league", "division", "new_league")
RARE_ANALYSIS_COLUMNS = ("league", "division", "new_league", "source", "team_code")
TEXT_COLUMNS = ("team_code", "league", "division", "new_league", "source", "note")
TARGET_MEAN_COLUMNS = ("league", "division", "new_league", "all_star", "years")
POWER_FACTORS = ("hm_run", "walks", "c_hm_run", "put_outs")
SCALED_COLUMNS = COUNT_COLUMNS + ("hit_rate", "power_product")
PREDICTORS = SCALED_COLUMNS + ("tier_code",)
TIER_LABELS = features.TIER_LABELS
SPLIT_SEED = 17
TEST_SIZE = 0.20
FOREST_SEED = 42
FOREST_TREES = 100
FOREST_MAX_DEPTH = 8
FOREST_MAX_BINS = 32
CURVE_DEPTHS = (2, 4, 6, 8, 10)
CURVE_BINS = (8, 16, 32, 64, 128)
BINS_CURVE_DEPTH = 5
FOLDS = 10
CURVE_PARALLELISM = 4
RARE_PERC = 0.01


def seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_seasons")


def records(spark: SparkSession, tables_dir: str, cols: Sequence[str]) -> DataFrame:
    """One row per record_id (rows loaded twice are exact copies), projected to ``cols``."""
    df = seasons(spark, tables_dir).select(col(KEY), *[col(c) for c in cols if c != KEY])
    return one_per_key(df, KEY)


# ---------------------------------------------------------------------------------------------
# Salary model chain


def clean_records(recs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clip salary to its quartile fences (lower floored at 0), then mean-fill salary and counts.

    ``recs`` has one row per record. Adds ``was_clipped`` and ``was_imputed``; ``keep`` columns
    pass through unchanged.
    """
    fence = outliers.fit_fences(recs, [TARGET], 0.25, 0.75, floor=0.0)[TARGET]
    s = present_double(recs, TARGET)
    flagged = recs.withColumns(
        {"was_clipped": outliers.is_outlier(s, fence), "was_imputed": s.isNull()}
    )
    clipped = outliers.apply_caps(flagged, {TARGET: fence})
    filled = missing.apply_means(clipped, missing.fit_means(clipped, STAT_COLUMNS))
    return filled.select(
        col(KEY), col(TARGET), *[col(c) for c in COUNT_COLUMNS], "was_clipped", "was_imputed",
        *[col(c) for c in keep],
    )


def with_products(cleaned: DataFrame) -> DataFrame:
    """Add hit_rate and power_product (double)."""
    hm, ab = F.col("hm_run"), F.col("at_bat")
    prod = F.col(POWER_FACTORS[0])
    for c in POWER_FACTORS[1:]:
        prod = prod * F.col(c)
    return cleaned.withColumns({"hit_rate": features.ratio(hm, ab), "power_product": prod})


def derive_features(cleaned: DataFrame) -> DataFrame:
    """Add hit_rate, power_product (double) and the quintile tier of power_product."""
    return features.quantile_bins(
        with_products(cleaned), "power_product", 5, TIER_LABELS, code_col="tier_code", label_col="tier_label"
    )


def scale_features(derived: DataFrame) -> DataFrame:
    """Standardise the 16 counts, hit_rate and power_product; salary and tier are unchanged."""
    return encoding.standard_scale(derived, SCALED_COLUMNS)


def split_records(df: DataFrame) -> DataFrame:
    return ordering.train_test_split(df, KEY, TEST_SIZE, SPLIT_SEED)


def training_rows(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The model table: record_id, split, features (19 doubles), label, plus ``keep``."""
    return model_table(records(spark, tables_dir, STAT_COLUMNS + tuple(keep)), keep)


def model_table(recs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean, derive, scale and split ``recs`` (one row per record_id), written."""
    with cached(recs):
        cleaned = write_table(clean_records(recs, keep), "clean_salary_table")
    scaled = scale_features(derive_features(cleaned))
    split = split_records(scaled)
    vec = F.array(*[F.col(c).cast("double") for c in PREDICTORS])
    table = split.select(
        col(KEY), "split", vec.alias("features"), F.col(TARGET).alias("label"),
        *[col(c) for c in keep],
    )
    return write_table(table, "salary_training_table")


def _model_input(training: DataFrame) -> DataFrame:
    return models.as_vector(training, "features", "vec")


def _train_test(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()):
    return _parts(training_rows(spark, tables_dir, keep))


def _parts(table: DataFrame):
    training = _model_input(table)
    n_train = training.where(F.col("split") == "train").count()
    train = models.stable_layout(training.where(F.col("split") == "train"), KEY, n_train)
    test = training.where(F.col("split") == "test")
    return training, train.cache(), test


def _forest(train: DataFrame, max_depth: int = FOREST_MAX_DEPTH):
    return models.random_forest(
        train, "vec", "label", FOREST_TREES, max_depth, FOREST_MAX_BINS, FOREST_SEED
    )


# ---------------------------------------------------------------------------------------------
# Jobs: ingest of delivered roster files


def ingest_roster_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed season stat rows of every accepted roster line (written, with the quarantine)."""
    accepted, _ = roster.ingest(read_table(spark, tables_dir, "roster_lines"))
    return accepted


def roster_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines that are neither a header nor an accepted row, with the first reason."""
    return roster.rejected_lines(roster.classify_lines(read_table(spark, tables_dir, "roster_lines")))


def roster_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: arrival, lines, header flag, accepted and rejected counts."""
    return roster.file_summary(roster.classify_lines(read_table(spark, tables_dir, "roster_lines")))


# ---------------------------------------------------------------------------------------------
# Jobs: cleaning and features


def clean_salary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table, written: salary clipped and filled, counts filled, as doubles."""
    with cached(records(spark, tables_dir, STAT_COLUMNS)) as recs:
        return write_table(clean_records(recs), "clean_salary_table")


def salary_by_league_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned salary per stored league value, with filled and clipped counts."""
    with cached(records(spark, tables_dir, STAT_COLUMNS + ("league",))) as recs:
        cleaned = clean_records(recs, keep=("league",))
        out = (
            cleaned.where(F.col("league").isNotNull())
            .groupBy("league")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if("was_imputed").alias("imputed"),
                F.count_if("was_clipped").alias("clipped"),
                F.avg(TARGET).alias("mean_salary"),
            )
        )
        return write_table(out, "salary_by_league_cleaned")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned records, written once so the derived steps read them instead of the raw table."""
    with cached(records(spark, tables_dir, STAT_COLUMNS)) as recs:
        return write_table(clean_records(recs), "clean_salary_table")


def derive_salary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_features(_cleaned(spark, tables_dir)).select(
        KEY, "hit_rate", "power_product", "tier_code", "tier_label"
    )


def salary_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned salary and record count per power-product tier."""
    return (
        derive_features(_cleaned(spark, tables_dir))
        .groupBy("tier_code", "tier_label")
        .agg(F.count(F.lit(1)).alias("n_records"), F.avg(TARGET).alias("mean_salary"))
    )


def scale_salary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = scale_features(derive_features(_cleaned(spark, tables_dir)))
    return scaled.select(KEY, *SCALED_COLUMNS, TARGET, "tier_code")


def salary_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written model table: split, 19 scaled predictors as an array, cleaned salary label."""
    return training_rows(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = seasons(spark, tables_dir).select(KEY).distinct()
    return split_records(keys).select(KEY, "split")


# ---------------------------------------------------------------------------------------------
# Jobs: models


def linear_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, _ = _train_test(spark, tables_dir)
    model = models.linear_regression(train, "vec", "label")
    rows = models.coefficients(model, PREDICTORS)
    train.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def _linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, test = _train_test(spark, tables_dir)
    model = models.linear_regression(train, "vec", "label")
    pred = model.transform(test).select(
        col(KEY), F.col("label").alias("actual"), F.col("prediction").alias("predicted")
    )
    out = write_table(pred, "linear_predictions")
    train.unpersist()
    return out


def linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linear_predictions(spark, tables_dir)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = _linear_predictions(spark, tables_dir)
    return models.regression_metrics(pred, "actual", "predicted")


def prediction_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = _linear_predictions(spark, tables_dir)
    return models.prediction_fit(pred, "actual", "predicted")


def random_forest_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the 100-tree forest (depth 8, 32 split bins per feature, seed 42)."""
    _, train, test = _train_test(spark, tables_dir)
    forest = _forest(train)
    scores = models.regression_metrics(forest.transform(test), "label", "prediction")
    out = scores.select(F.col("n").alias("n_test"), "rmse")
    row = out.first()
    train.unpersist()
    return spark.createDataFrame([(row["n_test"], row["rmse"])], "n_test bigint, rmse double")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, _ = _train_test(spark, tables_dir)
    forest = _forest(train)
    rows = models.feature_importance(forest, PREDICTORS, 20)
    train.unpersist()
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def salary_model_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, derive, scale, split, fit both models, keep them, and score them on test rows."""
    return spark.createDataFrame(
        _fit_and_score(training_rows(spark, tables_dir)),
        "model string, n_test bigint, mse double, rmse double, mae double, r2 double",
    )


def _fit_and_score(table: DataFrame) -> list[tuple]:
    """Fit both models on a model table, keep them, and return each one's scores on the test rows."""
    spark = table.sparkSession
    _, train, test = _parts(table)
    linear = models.linear_regression(train, "vec", "label")
    forest = _forest(train)
    terms = spark.createDataFrame(models.coefficients(linear, PREDICTORS), "term string, coefficient double")
    write_table(terms, "salary_linear", new_path(spark, "models", "salary_linear"))
    forest.write().overwrite().save(new_path(spark, "models", "salary_forest"))
    rows = []
    for name, model in (("linear", linear), ("forest", forest)):
        r = models.regression_metrics(model.transform(test), "label", "prediction").first()
        rows.append((name, r["n"], r["mse"], r["rmse"], r["mae"], r["r2"]))
    train.unpersist()
    return rows


def roster_to_model_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both salary models trained and scored on the delivered roster rows, and on the loaded table.

    Each source goes through the whole chain alone, with its own fences, means, edges and scaling.
    """
    delivered = ingest_roster_csv(spark, tables_dir)
    place = F.concat_ws(":", "file_name", "line_no").alias(KEY)
    sources = {
        "roster": delivered.select(place, *STAT_COLUMNS),
        "loaded": records(spark, tables_dir, STAT_COLUMNS),
    }
    rows = []
    for name, recs in sources.items():
        table = model_table(recs)
        n = table.count()
        rows += [(name, model, n, *scores) for model, *scores in _fit_and_score(table)]
    return spark.createDataFrame(
        rows,
        "source string, model string, n_rows bigint, n_test bigint, mse double, rmse double, mae double, r2 double",
    )


def features_and_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned records in original units: 19 numeric predictors, the tier coded by its order, and salary."""
    derived = derive_features(_cleaned(spark, tables_dir)).drop("tier_code")
    coded = encoding.ordinal_encode(derived, "tier_label", TIER_LABELS)
    names, table = features.features_and_label(coded, TARGET, KEY)
    return table.select(
        KEY, F.array(*[col(c).cast("double") for c in names]).alias("features"), col(TARGET).alias("label")
    )


def cross_validate_all_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stratified folds of a class-weighted logistic all-star classifier on the 19 predictors."""
    training = _model_input(training_rows(spark, tables_dir, keep=("all_star",)))
    # About 2% of seasons are all-star ones; weighting each class by n / (2 n_class) keeps the
    # classifier from predicting "not all-star" everywhere at its default 0.5 decision.
    folded = ordering.stratified_folds(training, KEY, "all_star", FOLDS).cache()
    clf = LogisticRegression(featuresCol="vec", labelCol="all_star", weightCol="class_weight", maxIter=100)
    s = models.cross_validate(clf, folded.withColumn("all_star", F.col("all_star").cast("double")),
                              "all_star", "fold", FOLDS, weight_col="class_weight")
    folded.unpersist()
    return spark.createDataFrame(
        [(FOLDS, s.accuracy, s.f1, s.roc_auc, s.precision, s.recall)],
        "n_folds int, accuracy double, f1 double, roc_auc double, precision double, recall double",
    )


def _curve_table(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    """The model table with folds (by ``label``, if given), laid out for several fits at a time."""
    training = _model_input(training_rows(spark, tables_dir, keep=(label,) if label else ()))
    folded = ordering.stratified_folds(training, KEY, label, FOLDS)
    cores = spark.sparkContext.defaultParallelism
    return models.stable_layout(folded, KEY, training.count(), max_parts=max(1, cores // CURVE_PARALLELISM)).cache()


def _curve_forest(label: str = "label", **settings) -> ForestRegressor:
    return ForestRegressor(
        featuresCol="vec", labelCol=label, numTrees=FOREST_TREES, maxBins=FOREST_MAX_BINS, seed=FOREST_SEED, **settings
    )


def validation_curve_forest_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean train and held-out R squared of the forest per maximum depth, over ten folds.

    Each fold has one forest of the greatest depth, which is scored cut off at every other one.
    """
    folded = _curve_table(spark, tables_dir)
    curve = forest_depths.depth_curve(
        _curve_forest(), folded, "label", CURVE_DEPTHS, models.r2_score, folds=FOLDS, parallelism=CURVE_PARALLELISM
    )
    folded.unpersist()
    return spark.createDataFrame(curve, "max_depth int, train_r2 double, validation_r2 double")


def validation_curve_forest_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean train and held-out R squared of the forest per limit on split candidates, over ten folds.

    Trees have depth 5, at which the candidates matter and 50 fits stay affordable.
    """
    folded = _curve_table(spark, tables_dir)
    forest = _curve_forest(maxDepth=BINS_CURVE_DEPTH)
    curve = models.validation_curve(
        forest, folded, "label", forest.maxBins, list(CURVE_BINS), "fold", FOLDS, CURVE_PARALLELISM
    )
    folded.unpersist()
    return spark.createDataFrame(curve, "max_bins int, train_r2 double, validation_r2 double")


def validation_curve_all_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean train and held-out ROC AUC of an all-star forest classifier per maximum depth, over ten stratified folds."""
    folded = _curve_table(spark, tables_dir, "all_star")
    # On labels 0 and 1 a regression forest is a classification forest that predicts the share of class 1.
    forest = _curve_forest("all_star", weightCol="class_weight")
    curve = forest_depths.depth_curve(
        forest, folded, "all_star", CURVE_DEPTHS, lambda scored, label: models.roc_auc(scored, label, "prediction"),
        folds=FOLDS, parallelism=CURVE_PARALLELISM,
        prepare=lambda train: train.withColumn("class_weight", models.class_weights(train, "all_star")),
    )
    folded.unpersist()
    return spark.createDataFrame(curve, "max_depth int, train_roc_auc double, validation_roc_auc double")


def salary_model_with_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the least-squares salary model without and with indicators of league, division and club.

    Levels rarer than one percent of all rows count as 'Rare'.
    """
    text = LEAGUE_COLUMNS + ("team_code",)
    frequent = encoding.frequent_levels(seasons(spark, tables_dir), text, RARE_PERC)
    table = encoding.apply_rare(_model_input(training_rows(spark, tables_dir, keep=text)), frequent)
    coded = encoding.one_hot_vectors(table, text, "indicators")
    both = VectorAssembler(inputCols=["vec", "indicators"], outputCol="with_text").transform(coded)
    rows = []
    with cached(both.select("split", "label", F.col("vec").alias("numeric"), "with_text")) as parts:
        train, test = (parts.where(F.col("split") == part) for part in ("train", "test"))
        for name in ("numeric", "with_text"):
            model = models.linear_regression(train, name, "label")
            fitted, unseen = (
                models.regression_metrics(model.transform(part), "label", "prediction").first() for part in (train, test)
            )
            rows.append((name, len(model.slopes), fitted["r2"], unseen["r2"], unseen["rmse"]))
    return spark.createDataFrame(
        rows, "feature_set string, n_features bigint, train_r2 double, test_r2 double, test_rmse double"
    )


# ---------------------------------------------------------------------------------------------
# Jobs: profiling


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_overview(seasons(spark, tables_dir))


def approx_table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_table_overview(seasons(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(seasons(spark, tables_dir), STAT_COLUMNS)


def quantile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quantile_table(seasons(spark, tables_dir), STAT_COLUMNS)


def approx_quantile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quantile_table(seasons(spark, tables_dir), STAT_COLUMNS)


def classify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.classify_columns(seasons(spark, tables_dir), 10, 20)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_summary(seasons(spark, tables_dir), STAT_COLUMNS)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_summary(seasons(spark, tables_dir), CATEGORY_COLUMNS)


def target_mean_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.target_mean_by(seasons(spark, tables_dir), TARGET, TARGET_MEAN_COLUMNS, "mean_salary")


def mean_by_all_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.mean_by_target(seasons(spark, tables_dir), "all_star", STAT_COLUMNS)


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(seasons(spark, tables_dir), TARGET, 100)


def log_salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.log_histogram(seasons(spark, tables_dir), TARGET, 50)


def column_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every stat column in 20 equal-width bins."""
    return profile.column_histograms(seasons(spark, tables_dir), STAT_COLUMNS, 20)


def target_mean_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per value of every stat column."""
    return profile.target_mean_by_number(seasons(spark, tables_dir), TARGET, STAT_COLUMNS, "mean_salary")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(seasons(spark, tables_dir), STAT_COLUMNS)


def explore_salary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploration pass as one long report of (section, column, item, value).

    Roles of every column; level counts and percents of the categorical columns; numeric
    summaries, box statistics, histograms and target means of every stat column; target means by
    category; and the two finer salary histograms.
    """
    df = seasons(spark, tables_dir)
    roles = profile.classify_columns(df).select(
        F.lit("role").alias("section"), "column", F.col("role").alias("item"),
        F.col("distinct").cast("double").alias("value"),
    )
    cats = profile.category_summary(df, CATEGORY_COLUMNS).select(
        F.lit("category_percent").alias("section"), "column", F.col("level").alias("item"),
        F.col("percent").alias("value"),
    )
    summary = profile.numeric_summary(df, STAT_COLUMNS)
    stat_names = [c for c in summary.columns if c != "column"]
    nums = summary.unpivot(["column"], stat_names, "item", "value").select(
        F.lit("numeric_summary").alias("section"), "column", "item", F.col("value").cast("double")
    )
    box = profile.box_stats(df, STAT_COLUMNS)
    box_names = [c for c in box.columns if c != "column"]
    boxes = box.select("column", *[F.col(c).cast("double").alias(c) for c in box_names]).unpivot(
        ["column"], box_names, "item", "value"
    ).select(F.lit("box_stats").alias("section"), "column", "item", "value")
    means = profile.target_mean_by(df, TARGET, TARGET_MEAN_COLUMNS, "mean_salary").select(
        F.lit("target_mean").alias("section"), "column", F.col("value").alias("item"),
        F.col("mean_salary").alias("value"),
    )
    number_means = profile.target_mean_by_number(df, TARGET, STAT_COLUMNS, "mean_salary").select(
        F.lit("target_mean_by_number").alias("section"), "column", F.col("value").cast("string").alias("item"),
        F.col("mean_salary").alias("value"),
    )
    bins = profile.column_histograms(df, STAT_COLUMNS, 20).select(
        F.lit("histogram").alias("section"), "column",
        F.format_string("%02d [%s, %s)", "bin", "low", "high").alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    hist = profile.histogram(df, TARGET, 100).select(
        F.lit("salary_histogram").alias("section"), F.lit(TARGET).alias("column"),
        F.format_string("%03d [%s, %s)", "bin", "low", "high").alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    loghist = profile.log_histogram(df, TARGET, 50).select(
        F.lit("log_salary_histogram").alias("section"), F.lit(TARGET).alias("column"),
        F.format_string("%03d [%s, %s)", "bin", "low", "high").alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    out = roles
    for part in (cats, nums, boxes, means, number_means, bins, hist, loghist):
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# Jobs: missing values


def missing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing.missing_table(seasons(spark, tables_dir))


def missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    flagged = missing.columns_with_missing(df)
    recs = one_per_key(df.select(KEY, *flagged), KEY)
    return missing.missing_flags(recs, KEY, flagged)


def missing_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = missing.missing_vs_target(seasons(spark, tables_dir), TARGET)
    return out.withColumnRenamed("mean_target", "mean_salary")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, STAT_COLUMNS)
    return missing.impute_mean(recs, STAT_COLUMNS).select(KEY, *STAT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Jobs: outliers


def outlier_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_thresholds(seasons(spark, tables_dir), STAT_COLUMNS, 0.5, 0.95)


def salary_fences_72_83(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_thresholds(seasons(spark, tables_dir), [TARGET], 0.72, 0.83).drop("column")


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.iqr_bounds(seasons(spark, tables_dir), STAT_COLUMNS, 0.0)


def approx_salary_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile fences from sketch quartiles (rank error at most n / 10000), floored at 0."""
    df = seasons(spark, tables_dir)
    q1, q3 = approx_quantiles(df, {TARGET: present_double(df, TARGET)}, (0.25, 0.75))[TARGET]
    if q1 is None:
        row = (None, None, None, None)
    else:
        r = q3 - q1
        row = (q1, q3, max(q1 - 1.5 * r, 0.0), q3 + 1.5 * r)
    return spark.createDataFrame([row], "q1 double, q3 double, low double, up double")


def has_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.has_outliers(seasons(spark, tables_dir), STAT_COLUMNS, 0.5, 0.95)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_report(seasons(spark, tables_dir), STAT_COLUMNS, 0.5, 0.95)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_rows(seasons(spark, tables_dir), TARGET, KEY, 0.25, 0.75, 0.0)


def outlier_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_preview(seasons(spark, tables_dir), TARGET, KEY, 0.5, 0.95)


def outlier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_count(seasons(spark, tables_dir), STAT_COLUMNS, 0.25, 0.75, 0.0)


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir).select(KEY, TARGET)
    return outliers.remove_outliers(df, TARGET, 0.5, 0.95)


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    recs = records(spark, tables_dir, STAT_COLUMNS)
    return outliers.cap_outliers(recs, STAT_COLUMNS, 0.5, 0.95, fit_on=df).select(KEY, *STAT_COLUMNS)


def winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    recs = records(spark, tables_dir, STAT_COLUMNS)
    return outliers.winsorize(recs, STAT_COLUMNS, 0.0, fit_on=df).select(KEY, *STAT_COLUMNS)


def clean_all_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap every stat column at median-based fences (fitted on all rows), then mean-fill."""
    df = seasons(spark, tables_dir)
    recs = records(spark, tables_dir, STAT_COLUMNS)
    with cached(outliers.cap_outliers(recs, STAT_COLUMNS, 0.5, 0.95, fit_on=df)) as capped:
        return write_table(
            missing.impute_mean(capped, STAT_COLUMNS).select(KEY, *STAT_COLUMNS),
            "clean_all_numeric_columns",
        )


# ---------------------------------------------------------------------------------------------
# Jobs: correlation


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.target_correlation(seasons(spark, tables_dir), COUNT_COLUMNS, TARGET, 0.60)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(seasons(spark, tables_dir), STAT_COLUMNS).select(
        "col_a", "col_b", "r"
    )


def redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.redundant_columns(seasons(spark, tables_dir), STAT_COLUMNS, 0.90)


# ---------------------------------------------------------------------------------------------
# Jobs: projections, features, ordering


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.select_columns(seasons(spark, tables_dir), numeric=True)


def ratio_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, ("hm_run", "at_bat"))
    return features.ratio_feature(recs, "hm_run", "at_bat", "hit_rate").select(KEY, "hit_rate")


def product_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, POWER_FACTORS)
    return features.product_feature(recs, POWER_FACTORS, "power_product").select(KEY, "power_product")


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, ("c_hits",))
    return features.quantile_bins(recs, "c_hits", 5, TIER_LABELS).select(KEY, "code", "label")


def sort_and_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, (TARGET,))
    recs = recs.withColumn(TARGET, present_double(recs, TARGET))
    return ordering.sort_and_index(recs, TARGET, KEY).select(KEY, TARGET, "idx")


def head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    df = df.withColumn(TARGET, present_double(df, TARGET))
    return ordering.head_tail(df, KEY, 5, ("player_id", "season", TARGET))


# ---------------------------------------------------------------------------------------------
# Jobs: encoding


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, LEAGUE_COLUMNS)
    out = encoding.label_encode(recs, LEAGUE_COLUMNS, "{}_num")
    return out.select(KEY, *[f"{c}_num" for c in LEAGUE_COLUMNS])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, LEAGUE_COLUMNS)
    return encoding.one_hot_long(recs, KEY, LEAGUE_COLUMNS, drop_first=True)


def rare_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = encoding.rare_analysis(seasons(spark, tables_dir), TARGET, RARE_ANALYSIS_COLUMNS)
    return out.withColumnRenamed("mean_target", "mean_salary")


def rare_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    keep = encoding.frequent_levels(df, TEXT_COLUMNS, RARE_PERC)
    recs = records(spark, tables_dir, TEXT_COLUMNS)
    return encoding.apply_rare(recs, keep).select(KEY, *TEXT_COLUMNS)


def rare_then_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = seasons(spark, tables_dir)
    keep = encoding.frequent_levels(df, ["team_code"], RARE_PERC)
    recs = encoding.apply_rare(records(spark, tables_dir, ("team_code",)), keep)
    return encoding.one_hot_long(recs, KEY, ["team_code"], drop_first=True).select(
        KEY, "level", "indicator"
    )


# ---------------------------------------------------------------------------------------------
# Jobs: clubs


def team_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club: matched records, distinct players and mean salary, clubs without rows kept.

    Stat rows are first reduced to one row per (club code, record), then aggregated per code,
    so the join with the club table sees one row per distinct code; the hot club's rows are
    combined inside each task before any shuffle.
    """
    recs = records(spark, tables_dir, ("team_code", "player_id", TARGET))
    per_code = recs.groupBy("team_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("player_id").alias("n_players"),
        F.avg(present_double(recs, TARGET)).alias("mean_salary"),
    )
    teams = read_table(spark, tables_dir, "teams").select("team_code", "league", "division")
    joined = teams.join(per_code, "team_code", "left")
    return joined.select(
        "team_code", "league", "division",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_players"),
        "mean_salary",
    )



# ---------------------------------------------------------------------------------------------
# Jobs: players


def salary_by_bats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batting side of the players table: players, their stat records and mean salary.

    Stat records are first reduced to one row per player (records, present salaries and their
    sum), so the join with the players table is one row per player on each side; players with
    no stat rows count with zero records, and a missing side is its own group.
    """
    recs = records(spark, tables_dir, ("player_id", TARGET))
    s = present_double(recs, TARGET)
    per_player = recs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(s).alias("n_salary"), F.sum(s).alias("sum_salary")
    )
    players = read_table(spark, tables_dir, "players").select("player_id", "bats")
    joined = players.join(per_player, "player_id", "left")
    return joined.groupBy("bats").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.try_divide(F.sum("sum_salary"), F.sum("n_salary")).alias("mean_salary"),
    )


def salary_by_player_career(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player of the players table: stat records, distinct seasons, first and last season,
    the largest career hits total seen, and mean salary; players without stat rows included.

    Stat records are reduced to one row per player before the join, so both sides of the join
    hold one row per player and are co-partitioned by the shuffle on ``player_id``.
    """
    recs = records(spark, tables_dir, ("player_id", "season", "c_hits", TARGET))
    s = present_double(recs, TARGET)
    per_player = recs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("season").alias("n_seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.max("c_hits").alias("max_c_hits"),
        F.avg(s).alias("mean_salary"),
    )
    players = read_table(spark, tables_dir, "players").select("player_id", "full_name", "bats", "country")
    return players.join(per_player, "player_id", "left").select(
        "player_id", "full_name", "bats", "country",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_seasons", F.lit(0)).cast("bigint").alias("n_seasons"),
        "first_season", "last_season", "max_c_hits", "mean_salary",
    )
