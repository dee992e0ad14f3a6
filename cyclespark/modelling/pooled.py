"""A pooled risk model for all economies, including those with too few rows or only one class.

Unlike a per-economy fit, this one grows with the dataset, so it uses distributed MLlib training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from cyclespark.functions.numbers import sigmoid
from cyclespark.modelling import logistic
from cyclespark.modelling.folds import fold_test_size, fold_train_size
from cyclespark.modelling.inputs import feature_columns
from cyclespark.schemas import ECONOMY_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.folders import materialize

MAX_ITERATIONS = 500


@dataclass(frozen=True)
class PooledModel:
    """The result of :func:`train`. Both tables are empty unless the training data has both classes.

    Attributes:
        models: A model table with the shared coefficients and per-economy scaling, for use with
            ``logistic.predict``.
        summary: One row per feature with its coefficient and the model's hold-out Brier score.
    """

    models: DataFrame
    summary: DataFrame


def standardize(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add an ``is_train`` flag and each economy's ``mean`` and ``scale``.

    Both statistics are arrays with one element per feature, computed from training rows only.
    Economies with too few rows for a hold-out set are dropped.
    """
    time_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_rows = col("months")
    num_folds = settings.folds
    split_rows = (
        df.withColumn("months", count("*").over(full_window))
        .withColumn("place", row_number().over(time_window))
        .filter(fold_test_size(num_rows, num_folds) > 0)
        .withColumn(
            "is_train",
            col("place") <= fold_train_size(num_rows, num_folds - 1, num_folds),
        )
    )

    columns = feature_columns(settings.features)
    means, scales = [], []
    for column in columns:
        train_value = when(col("is_train"), col(column))
        min_value = F.min(train_value).over(full_window)
        has_variance = min_value < F.max(train_value).over(full_window)
        means.append(
            when(has_variance, avg(train_value).over(full_window)).otherwise(min_value)
        )
        scales.append(
            when(has_variance, stddev_pop(train_value).over(full_window)).otherwise(1.0)
        )
    return split_rows.select(
        *ECONOMY_KEY,
        *columns,
        "target",
        "is_train",
        array(*means).alias("mean"),
        array(*scales).alias("scale"),
    )


def balanced_weight(num_rows: int, num_positives: int) -> Column:
    """Return sample weights that give each class half of the total weight."""
    return num_rows / (
        2
        * when(col("target") == 1, float(num_positives)).otherwise(
            num_rows - num_positives
        )
    )


def train(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> PooledModel:
    """Fit one model to the pooled training rows, standardised per economy."""
    values = [col(column) for column in feature_columns(settings.features)]
    pooled_rows = materialize(standardize(df, settings), "pooled-input")
    train_rows = pooled_rows.filter("is_train")
    num_rows, num_positives = train_rows.agg(
        count("*"), count_if(col("target") == 1)
    ).first()

    has_both_classes = 0 < num_positives < num_rows
    intercept, coefficients = 0.0, [0.0] * len(values)
    if has_both_classes:
        z_scores = logistic.z_scores(values, struct("mean", "scale"))
        examples = train_rows.select(
            array_to_vector(array(*z_scores)).alias("features"),
            col("target").alias("label"),
            balanced_weight(num_rows, num_positives).alias("weight"),
        )
        # MLlib averages the loss, so a unit L2 penalty on the summed loss is 1 / num_rows here.
        estimator = LogisticRegression(
            weightCol="weight", regParam=1 / num_rows, standardization=False
        )
        lr_model = estimator.setTol(1e-14).setMaxIter(MAX_ITERATIONS).fit(examples)
        if lr_model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the pooled fit did not converge in {MAX_ITERATIONS} iterations"
            )
        intercept = lr_model.intercept
        coefficients = lr_model.coefficients.toArray().tolist()

    model = struct(
        lit(intercept).alias("intercept"),
        "mean",
        "scale",
        lit(coefficients).alias("coefficient"),
    )
    holdout_rows = pooled_rows.filter(~col("is_train") & has_both_classes).withColumns(
        {"model": model, "train_rows": lit(num_rows).cast("bigint")}
    )
    economy_models = holdout_rows.select(*ECONOMY_KEY, "train_rows", "model").distinct()
    squared_error = (sigmoid(logistic.log_odds(values)) - col("target")) ** 2
    feature_coefficients = arrays_zip(
        lit(list(settings.features)).alias("feature"),
        lit(coefficients).alias("coefficient"),
    )
    summary = (
        holdout_rows.groupBy("train_rows")
        .agg(count("*").alias("test_rows"), avg(squared_error).alias("brier_score"))
        .select(
            inline(feature_coefficients),
            lit(intercept).alias("intercept"),
            "train_rows",
            "test_rows",
            "brier_score",
        )
    )
    return PooledModel(
        logistic.to_model_table(economy_models, settings.features), summary
    )
