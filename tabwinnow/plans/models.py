"""Jobs that evaluate a feature selection by classifier performance on held-out rows.

``held_out`` is a SQL predicate. Matching rows of class 0 or 1 are used only for scoring; they are excluded
from threshold computation, ranking, class balancing and training.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.operators import classifier
from tabwinnow.operators.classifier import PENALTY, LinearModel
from tabwinnow.operators.columns import filter_by_class
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource


def _train_test_split(
    spark: SparkSession, source: TableSource, held_out: str
) -> tuple[DataFrame, DataFrame, Layout]:
    df, layout = source.read(spark)
    labelled_df = filter_by_class(df, layout, 0, 1)
    return (
        labelled_df.filter(f"({held_out}) IS NOT TRUE"),
        labelled_df.filter(held_out),
        layout,
    )


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the model that :func:`train_classifier` saved under ``path``."""
    model_params = Folder(spark, path).read_note("model")
    if model_params is None:
        raise FileNotFoundError(f"{path} holds no model")
    return LinearModel(**model_params)


def train_classifier(
    spark: SparkSession,
    source: TableSource,
    held_out: str,
    output: str,
    *,
    top: int = DEFAULT_TOP_N,
    penalty: float = PENALTY,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train on the ``top`` features of class-balanced rows, and write ``predictions`` for the held-out rows.

    The model and its feature list are saved to ``model.json``, and scoring uses the saved copy.
    Reports the true positive and true negative rates, and whether the model is ``constant`` because a
    class is missing from the training set.
    """
    job = Job(
        spark,
        output,
        "train_classifier",
        source=source,
        held_out=held_out,
        top=top,
        penalty=penalty,
        seed=seed,
    )
    train_df, test_df, layout = _train_test_split(spark, source, held_out)
    job.note(
        "model",
        lambda: asdict(
            classifier.train_on_top_features(train_df, layout, [top], penalty, seed)[0]
        ),
    )
    model = load_model(spark, output)
    predictions_df = job.stage(
        "predictions", lambda: classifier.predict(test_df, layout, model)
    )
    return job.finish(
        constant=not model.features,
        **classifier.class_recall_rates(predictions_df, layout).collect()[0].asDict(),
    )


def compare_feature_counts(
    spark: SparkSession,
    source: TableSource,
    held_out: str,
    output: str,
    *,
    counts: tuple[int, ...] = (30, 60, 90, 120),
    penalty: float = PENALTY,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train on the top N features for each N in ``counts``, and write held-out ``scores`` and the AUC ``curve``.

    Reports whether the models are ``constant`` because a class is missing from the training set.
    """
    settings = {
        "held_out": held_out,
        "counts": counts,
        "penalty": penalty,
        "seed": seed,
    }
    job = Job(spark, output, "compare_feature_counts", source=source, **settings)
    train_df, test_df, layout = _train_test_split(spark, source, held_out)

    def train_models() -> dict:
        return {
            "models": list(
                map(
                    asdict,
                    classifier.train_on_top_features(
                        train_df, layout, counts, penalty, seed
                    ),
                )
            )
        }

    models = [
        LinearModel(**model_params)
        for model_params in job.note("models", train_models)["models"]
    ]

    def build_scores() -> DataFrame:
        score_exprs = (
            sql.struct(feature_count=str(count), score=model.score())
            for count, model in zip(counts, models)
        )
        scored_df = test_df.selectExpr(
            layout.key_sql, layout.label_sql, f"{sql.array(score_exprs)} AS scores"
        )
        return scored_df.selectExpr(
            layout.key_sql, layout.label_sql, "inline_outer(scores)"
        )

    scores_df = job.stage("scores", build_scores)
    job.stage(
        "curve", lambda: classifier.area_under_roc(scores_df, layout, "feature_count")
    )
    return job.finish(constant=not any(model.features for model in models))
