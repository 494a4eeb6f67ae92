"""Feature engineering, training and evaluation for linear models.

The functions take training and scoring rows in one DataFrame, distinguished by the ``is_training`` column.
All parameters are fitted on the training rows only. Features and labels are SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from gleanery.operators.keyed import skew_join

_REG_PARAM = 0.001
_SCORE_BINS = 10_000


def with_smoothed_group_means(
    df: DataFrame, specs: Mapping[str, tuple[str, str]], prior_rows: float = 1.0
) -> DataFrame:
    """Add a smoothed group mean column for each ``name: (group column, value)`` entry in ``specs``.

    The global mean acts as a prior with weight ``prior_rows``, so small and unseen groups shrink towards it.
    """
    train_df = df.filter("is_training")
    priors_df = train_df.selectExpr(
        *(f"coalesce(avg({value}), 0) AS {name}" for name, (_, value) in specs.items())
    )
    priors = priors_df.first().asDict()
    for group_col in dict.fromkeys(group_col for group_col, _ in specs.values()):
        smoothed_means = [
            expr(
                f"(sum({value}) + {prior_rows * priors[name]}D) / (count({value}) + {prior_rows}D) AS {name}"
            )
            for name, (spec_group_col, value) in specs.items()
            if spec_group_col == group_col
        ]
        df = skew_join(
            df, train_df.groupBy(group_col).agg(*smoothed_means), [group_col]
        )
    return df.fillna(priors)


def with_ridge_prediction(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    prediction_col: str,
    limits: tuple[float, float],
) -> DataFrame:
    """Add a ridge regression prediction clipped to ``limits``, or null if there are no labelled training rows."""
    clipped = least(greatest("_margin", lit(limits[0])), lit(limits[1]))
    regression = LinearRegression(solver="normal", regParam=_REG_PARAM)
    return _fit_and_score(regression, df, features, label, prediction_col, clipped)


def with_logistic_probability(
    df: DataFrame, features: Sequence[str], label: str, probability_col: str
) -> DataFrame:
    """Add the logistic regression probability of a boolean label, or null if there are no training rows."""
    regression = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-3)
    return _fit_and_score(
        regression,
        df,
        features,
        label,
        probability_col,
        expr("1 / (1 + exp(-_margin))"),
    )


def _fit_and_score(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    score: Column,
) -> DataFrame:
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    features_df = df.withColumns(
        {"features": vector, "label": expr(f"double({label})")}
    )
    train_df = features_df.filter("is_training AND label IS NOT NULL")
    if train_df.isEmpty():
        return df.selectExpr("*", f"double(NULL) AS {output_col}")
    model = estimator.fit(train_df)
    # Avoid sending the model to executors: it references the session, which cannot be serialised after an `observe`.
    terms = (
        expr(f"double({feature})") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return df.withColumn("_margin", sum(terms, lit(model.intercept))).select(
        *df.columns, score.alias(output_col)
    )


def evaluate_regression(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row of test set error metrics for the model and a baseline that predicts the training median.

    Rows with a null ``label`` are excluded. Medians are approximate.
    """
    train_median = (
        df.filter("is_training")
        .selectExpr(f"double(percentile_approx({label}, 0.5))")
        .scalar()
    )
    test_df = df.filter(f"NOT is_training AND ({label}) IS NOT NULL").withColumn(
        "_baseline", train_median
    )
    metrics = ["count(*) AS n_tested"]
    for name, predicted in {"model": prediction, "baseline": "_baseline"}.items():
        error = f"abs({predicted} - ({label}))"
        metrics.append(f"avg({error}) AS {name}_mean_error")
        metrics.append(
            f"percentile_approx({error} / ({label}), 0.5) AS {name}_median_relative_error"
        )
    return test_df.selectExpr(*metrics)


def evaluate_classifier(
    predictions: DataFrame, label: str, probability: str
) -> DataFrame:
    """Return one row with the ROC AUC and calibration metrics. Scores within 0.0001 may count as ties."""
    bins = predictions.groupBy(
        expr(f"floor({probability} * {_SCORE_BINS}) AS bin")
    ).agg(
        expr(f"count_if({label}) AS n_true"),
        expr(f"count_if(NOT {label}) AS n_false"),
        expr(f"sum({probability}) AS expected"),
    )
    return bins.selectExpr(
        "*", "sum(n_false) OVER (ORDER BY bin) - n_false / 2 AS n_beaten"
    ).selectExpr(
        "coalesce(sum(n_true + n_false), 0) AS n_tested",
        "try_divide(sum(n_true * n_beaten), double(sum(n_true)) * sum(n_false)) AS roc_area",
        "sum(n_true) / sum(n_true + n_false) AS true_share",
        "sum(expected) / sum(n_true + n_false) AS mean_probability",
    )
