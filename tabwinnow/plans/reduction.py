"""Jobs that reduce a table to its top features or to representative rows (prototypes)."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.errors import DataError
from tabwinnow.functions import numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.operators import condensing, points, prototypes, ranking
from tabwinnow.operators.columns import filter_by_class, pack_features, replace_columns
from tabwinnow.operators.points import POINT_COLUMNS
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.sources.points import PointSource
from tabwinnow.sources.tables import TableSource, repartition_small_input


def project_top_features(
    spark: SparkSession, source: TableSource, output: str, *, top: int = DEFAULT_TOP_N
) -> JobResult:
    """Write a scaled table's ``top`` features to ``selected``, and its projection onto them to ``narrow``.

    Rows with a class other than 0 or 1 are dropped. Both tables are empty if no threshold can be computed.
    """
    job = Job(spark, output, "project_top_features", source=source, top=top)
    _, layout = write_top_features(job, *source.read(spark), top)
    return job.finish(features=list(layout.features))


def write_top_features(
    job: Job, df: DataFrame, layout: Layout, top: int
) -> tuple[DataFrame, Layout]:
    """Run the ``selected`` and ``narrow`` stages of a job, and return the ``narrow`` table and its layout."""

    def build_selected() -> DataFrame:
        ranking_df = ranking.rank_features(pack_features(df, layout), layout, top)
        return ranking_df.filter("selected").selectExpr(
            "feature", "position", "cut", "log_product", "rank"
        )

    def build_narrow() -> DataFrame:
        feature_exprs = (
            f"{numbers.finite_or_null(f'DOUBLE({column})')} AS {column}"
            for column in map(sql.quote, selected_layout.features)
        )
        projected_df = filter_by_class(df, layout, 0, 1).selectExpr(
            *layout.around(*feature_exprs)
        )
        return projected_df if selected_layout.features else projected_df.limit(0)

    selected_layout = layout.narrow(
        row.feature for row in job.stage("selected", build_selected).collect()
    )
    return job.stage("narrow", build_narrow), selected_layout


def make_vectors(spark: SparkSession, source: TableSource, output: str) -> JobResult:
    """Write the complete rows of a scaled table as labelled ``vectors``, and report how many rows were dropped."""
    job = Job(spark, output, "make_vectors", source=source)
    df, layout = source.read(spark)
    packed_df = repartition_small_input(
        pack_features(df, layout), layout.key, source.path
    )
    vectors_df = job.stage("vectors", lambda: points.labeled_vectors(packed_df, layout))
    vector_count = vectors_df.count()
    return job.finish(vectors=vector_count, left_out=df.count() - vector_count)


def select_prototypes(
    spark: SparkSession,
    source: PointSource,
    output: str,
    *,
    share: float = prototypes.SELECTION_FRACTION,
    iterations: int = prototypes.ITERATIONS,
    neighbours: int = prototypes.NEIGHBOURS,
    bucket_size: int = prototypes.BUCKET_SIZE,
    seed: int = prototypes.SEED,
) -> JobResult:
    """Select a fraction (``share``) of the labelled vectors by hill climbing, and write them to ``prototypes``.

    ``outcomes`` records the selection result for every valid point. Invalid points are dropped and counted.
    """
    settings = {"share": share, "iterations": iterations, "k": neighbours, "seed": seed}
    job = Job(
        spark,
        output,
        "select_prototypes",
        source=source,
        bucket_size=bucket_size,
        **settings,
    )
    valid_df, valid_count, invalid_count = source.read_counted(spark)
    num_buckets = prototypes.bucket_count(valid_count, bucket_size)
    _write_outcomes(
        job, prototypes.hill_climb(valid_df, num_buckets, **settings), "selected"
    )
    return job.finish(used=valid_count, left_out=invalid_count, buckets=num_buckets)


def condense_in_buckets(
    spark: SparkSession,
    source: PointSource,
    output: str,
    *,
    neighbours: int = prototypes.NEIGHBOURS,
    bucket_size: int = prototypes.BUCKET_SIZE,
    seed: int = prototypes.SEED,
) -> JobResult:
    """Condense random buckets of labelled vectors in one pass, and write the retained points to ``prototypes``.

    ``outcomes`` records the selection result for every valid point. Invalid points are dropped and counted.
    """
    job = Job(
        spark,
        output,
        "condense_in_buckets",
        source=source,
        k=neighbours,
        bucket_size=bucket_size,
        seed=seed,
    )
    valid_df, valid_count, invalid_count = source.read_counted(spark)
    num_buckets = prototypes.bucket_count(valid_count, bucket_size)
    _write_outcomes(
        job,
        prototypes.condense_in_buckets(valid_df, num_buckets, neighbours, seed),
        "added_round IS NOT NULL",
    )
    return job.finish(used=valid_count, left_out=invalid_count, buckets=num_buckets)


def _write_outcomes(job: Job, outcomes_df: DataFrame, prototype_predicate: str) -> None:
    """Write ``outcomes`` with null features for non-prototypes, then derive ``prototypes`` from that table."""
    pruned_df = replace_columns(
        outcomes_df, {"features": f"IF({prototype_predicate}, features, NULL)"}
    )
    stored_df = job.stage("outcomes", lambda: pruned_df)
    job.stage(
        "prototypes",
        lambda: stored_df.filter(prototype_predicate).selectExpr(POINT_COLUMNS),
    )


def condense(
    spark: SparkSession, source: PointSource, output: str, *, neighbours: int = 1
) -> JobResult:
    """Write ``prototypes``: a subset with which k-NN (k = ``neighbours``) classifies every labelled vector correctly."""
    job = Job(spark, output, "condense", source=source, k=neighbours)
    job.stage(
        "prototypes",
        lambda: condensing.condense(
            source.read_spread(spark), source.dimensions, neighbours
        ),
    )
    return job.finish()


def tune_prototypes(
    spark: SparkSession,
    source: PointSource,
    held_out: PointSource,
    output: str,
    *,
    shares: tuple[float, ...] = (0.05, 0.15, 0.3),
    iterations: tuple[int, ...] = (5, 200),
    neighbours: int = prototypes.NEIGHBOURS,
    seed: int = prototypes.SEED,
) -> JobResult:
    """Grid search hill climbing over ``shares`` and ``iterations``, and write the best subset to ``prototypes``.

    ``subsets`` contains the points selected by each combination, and ``trials`` its accuracy on held-out points.
    """
    settings = {
        "shares": shares,
        "iterations": iterations,
        "k": neighbours,
        "seed": seed,
    }
    job = Job(
        spark, output, "tune_prototypes", source=source, held_out=held_out, **settings
    )
    dimensions = source.shared_dimensions(held_out)
    (valid_df, valid_count, _), held_out_df = source.read_counted(
        spark
    ), held_out.read_probes(spark)
    if not valid_count or held_out_df.isEmpty():
        raise DataError("tuning needs usable points both to select from and to test on")
    grid_df = prototypes.hill_climb_grid(
        valid_df,
        prototypes.bucket_count(valid_count),
        shares,
        iterations,
        neighbours,
        seed,
    )
    subsets_df = job.stage("subsets", lambda: grid_df)
    trials_df = job.stage(
        "trials",
        lambda: prototypes.compare_subsets(
            subsets_df, held_out_df, dimensions, neighbours
        ),
    )
    best_trial = trials_df.filter("chosen").collect()[0]
    job.stage(
        "prototypes",
        lambda: prototypes.select_grid_subset(
            subsets_df, best_trial.share, best_trial.iterations
        ),
    )
    return job.finish(
        share=best_trial.share,
        iterations=best_trial.iterations,
        accuracy=best_trial.accuracy,
    )
