"""Jobs that write subsets of a table's rows, keeping all columns."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.functions.labels import NEGATIVE
from tabwinnow.layout import Layout
from tabwinnow.operators import sampling
from tabwinnow.operators.columns import binarize_label
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.sources.tables import TableSource, repartition_small_input


def sample(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Write a reproducible random sample of a table to ``sample``."""
    job = Job(spark, output, "sample", source=source, fraction=fraction, seed=seed)
    job.stage(
        "sample", lambda: sampling.bernoulli_sample(*source.read(spark), fraction, seed)
    )
    return job.finish()


def balance(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    exact: bool = False,
    within: str | None = None,
    negative: str | None = None,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Keep all positives, undersample the negatives to match, and write the result to ``balanced``.

    Class counts match in expectation by default, exactly if ``exact`` is set, or in expectation for each value of
    the ``within`` column. For a raw table, ``negative`` is the label value that maps to class 0.
    """
    if exact and within:
        raise ValueError("balancing is either exact or within groups")
    job = Job(
        spark,
        output,
        "balance",
        source=source,
        exact=exact,
        within=within,
        negative=negative,
        seed=seed,
    )

    def build_balanced(df: DataFrame, layout: Layout) -> DataFrame:
        if negative is not None:
            df = binarize_label(df, layout, negative)
        if within:
            return sampling.balance_within_groups(df, layout, within, seed)
        return (sampling.balance_exactly if exact else sampling.balance_classes)(
            df, layout, seed
        )

    job.stage("balanced", lambda: build_balanced(*source.read(spark)))
    return job.finish()


def split_by_class(
    spark: SparkSession, source: TableSource, output: str, *, negative: str = NEGATIVE
) -> JobResult:
    """Write a raw table to ``by_class``, partitioned by 0/1 label so that each class can be read separately."""
    job = Job(spark, output, "split_by_class", source=source, negative=negative)
    df, layout = source.read(spark)
    repartitioned_df = repartition_small_input(df, layout.key, source.path)
    job.stage(
        "by_class",
        lambda: binarize_label(repartitioned_df, layout, negative),
        partition_by=[layout.label],
    )
    return job.finish()
