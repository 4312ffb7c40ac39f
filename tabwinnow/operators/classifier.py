"""A linear classifier for evaluating a feature selection.

The model is a ridge regression on the 0/1 label, which Spark ML fits in a single pass over the rows. With
few positives and many correlated features, strong regularization matters more than the choice of loss.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import numbers, sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.operators import ranking, weighting
from tabwinnow.operators.columns import filter_by_class, pack_features
from tabwinnow.operators.sampling import ClassCounts

PENALTY = 0.75

# Scores are rounded to this many decimals to bound the number of distinct scores ranked for an exact AUC.
SCORE_DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model over named features. ``fills`` holds the imputation value for each feature."""

    features: Sequence[str]
    fills: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    def score(self) -> str:
        """Return a SQL expression that scores the feature columns in [0, 1]; 0.5 or more means the positive class."""
        raw_score = sql.double(self.intercept)
        if self.features:
            coefficients = sql.array(map(sql.double, self.coefficients))
            terms = f"zip_with({_impute_missing(numbers.vector(self.features), self.fills)}, {coefficients}, (x, c) -> x * c)"
            raw_score = (
                f"aggregate({terms}, {raw_score}, (so_far, term) -> so_far + term)"
            )
        # Apply the logistic function that is tangent to the fitted line at 0.5.
        return f"round(1 / (1 + exp(2 - 4 * {raw_score})), {SCORE_DECIMALS})"


def _impute_missing(values: str, fill_values: Sequence[float]) -> str:
    fill_array = sql.array(map(sql.double, fill_values))
    return f"zip_with({values}, {fill_array}, (x, fill) -> IF({numbers.is_finite('x')}, x, fill))"


def train_on_top_features(
    df: DataFrame,
    layout: Layout,
    feature_counts: Sequence[int],
    penalty: float = PENALTY,
    seed: int = DEFAULT_SEED,
) -> list[LinearModel]:
    """Rank the features, then train a model on the top N for each N in ``feature_counts``, using class-balanced rows.

    All models share the ranking and the balanced rows. If the data yields no threshold, all weights are
    1 and the features rank in column order. If a class is missing, training is skipped: the models have
    no features and return a constant score that predicts the class present, or 0.5 if neither is.
    """
    layout = replace(layout, carry=())
    packed_df = filter_by_class(pack_features(df, layout), layout, 0, 1)
    counts = ClassCounts.of(packed_df, layout)
    if not all(counts):
        return [
            LinearModel(
                [], [], [], counts.positives / sum(counts) if any(counts) else 0.5
            )
        ] * len(feature_counts)
    balanced = weighting.balance_and_find_threshold(packed_df, layout, seed, counts)
    scores = ranking.log_products(
        weighting.with_threshold(packed_df, balanced.cut or math.inf), layout
    )
    ranked = sorted(
        scores.selectExpr(
            "log_product", "position", "feature", "nvl(mean_value, 0) AS fill"
        ).collect()
    )

    def train(top_features: list) -> LinearModel:
        fill_values = [row.fill for row in top_features]
        features_expr = f"transform({sql.array(str(row.position) for row in top_features)}, position -> features[position])"
        train_df = balanced.rows.select(
            F.expr(f"{layout.label_sql} AS label"),
            array_to_vector(F.expr(_impute_missing(features_expr, fill_values))).alias(
                "features"
            ),
        )
        model = LinearRegression(regParam=penalty).fit(train_df)
        coefficients = model.coefficients.toArray().tolist()
        return LinearModel(
            [row.feature for row in top_features],
            fill_values,
            coefficients,
            model.intercept,
        )

    return [train(ranked[:count]) for count in feature_counts]


def predict(df: DataFrame, layout: Layout, model: LinearModel) -> DataFrame:
    """Return each row's key, label, ``score`` and ``predicted`` class."""
    scored_df = df.selectExpr(
        layout.key_sql, layout.label_sql, f"{model.score()} AS score"
    )
    return scored_df.selectExpr("*", "IF(score >= 0.5, 1, 0) AS predicted")


def class_recall_rates(predictions: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the recall of each class, which is null if the class is absent."""
    label = layout.label_sql
    return predictions.selectExpr(
        f"avg(IF({label} = 1, predicted, NULL)) AS true_positive_rate",
        f"avg(IF({label} = 0, 1 - predicted, NULL)) AS true_negative_rate",
    )


def area_under_roc(scored_df: DataFrame, layout: Layout, group_col: str) -> DataFrame:
    """Compute the exact ``auc`` of ``score`` per group, counting ties as half. It is null if a class is absent.

    Rows are pre-aggregated by distinct score, so the window spans at most 10**SCORE_DECIMALS + 1 rows.
    """
    score_counts = scored_df.groupBy(group_col, "score").agg(
        F.expr(f"DOUBLE(count_if({layout.label_sql} = 1)) AS positives"),
        F.expr(f"DOUBLE(count_if({layout.label_sql} = 0)) AS negatives"),
    )
    negatives_below = f"sum(negatives) OVER (PARTITION BY {group_col} ORDER BY score) - negatives / 2 AS beaten"
    auc = "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS auc"
    return (
        score_counts.selectExpr("*", negatives_below)
        .groupBy(group_col)
        .agg(F.expr(auc))
    )
