import pytest

from tabwinnow import Layout
from tabwinnow.operators import sampling
from tests.helpers import assert_count_near_expected, get_query_plan, rows_of

LAYOUT = Layout(("x",), carry=("protein",))


def classes(spark, positives: int, negatives: int):
    """Create a DataFrame of class 1 rows, then class 0 rows, then two rows with invalid labels (2 and null)."""
    label_expr = f"CASE WHEN id < {positives} THEN 1 WHEN id < {positives + negatives} THEN 0 WHEN id % 2 = 0 THEN 2 END"
    df = spark.range(positives + negatives + 2)
    return df.selectExpr(
        "id AS row_id",
        "nullif(id % 3, 0) AS protein",
        "0.5D AS x",
        f"{label_expr} AS class",
    )


def count_by_class(df) -> dict:
    return dict(rows_of(df.groupBy("class").count()))


@pytest.mark.parametrize(
    ("positives", "negatives", "ratio", "fraction"),
    [(2, 8, 0.25, 0.25), (6, 3, 2, 1), (0, 3, 0, 0), (3, 0, None, None)],
)
def test_class_ratio(spark, positives, negatives, ratio, fraction):
    df = classes(spark, positives, negatives)
    assert rows_of(sampling.class_ratio(df, LAYOUT)) == [
        (positives, negatives, 2, ratio, fraction)
    ]


@pytest.mark.parametrize(
    "sample",
    [
        lambda df, seed: sampling.bernoulli_sample(df, LAYOUT, 0.1, seed),
        lambda df, seed: sampling.balance_classes(df, LAYOUT, seed),
        lambda df, seed: sampling.balance_exactly(df, LAYOUT, seed),
        lambda df, seed: sampling.balance_within_groups(df, LAYOUT, "protein", seed),
    ],
    ids=["bernoulli", "expected", "exact", "within"],
)
def test_sampling_is_uniform_and_depends_only_on_seed(spark, sample):
    df = classes(spark, 3000, 30_000)
    sampled = rows_of(sample(df, 1))
    assert sampled == rows_of(
        sample(df.repartition(5).sortWithinPartitions("protein"), 1)
    )
    assert sampled != rows_of(sample(df, 2))
    for start in range(3000, 33_000, 10_000):
        assert_count_near_expected(
            sum(start <= row[0] < start + 10_000 for row in sampled), 1000
        )


@pytest.mark.parametrize(
    "balance", [sampling.balance_classes, sampling.balance_exactly]
)
def test_balancing_handles_positive_majority_and_single_class(spark, balance):
    assert count_by_class(balance(classes(spark, 6, 3), LAYOUT)) == {1: 6, 0: 3}
    assert count_by_class(balance(classes(spark, 3, 0), LAYOUT)) == {1: 3}
    assert count_by_class(balance(classes(spark, 0, 3), LAYOUT)) == {}


@pytest.mark.parametrize("positives", [1, 777, 19_999])
def test_exact_balancing_gives_equal_class_counts_without_shuffle(
    spark, either_plan, positives
):
    balanced_df = sampling.balance_exactly(classes(spark, positives, 20_000), LAYOUT)
    assert count_by_class(balanced_df) == {0: positives, 1: positives}
    assert "Exchange" not in get_query_plan(balanced_df)


def test_balance_within_groups_uses_per_group_fraction(spark, either_plan):
    group_expr = "CASE WHEN id < 4000 THEN NULL WHEN id < 4100 THEN 1 WHEN id < 4200 THEN 2 ELSE 3 END AS protein"
    label_expr = "INT(id < 800 OR id BETWEEN 4100 AND 4289) AS class"
    df = spark.range(4300).selectExpr(
        "id AS row_id", group_expr, "0.5D AS x", label_expr
    )
    counts_df = (
        sampling.balance_within_groups(df, LAYOUT, "protein")
        .groupBy("protein", "class", "keep_fraction")
        .count()
    )
    (*sampled_group, negative_count), *other_groups = rows_of(
        counts_df, "protein", "class"
    )
    assert sampled_group == [None, 0, 0.25]
    assert_count_near_expected(negative_count, 800)
    assert other_groups == [
        (None, 1, 0.25, 800),
        (2, 1, 1.0, 100),
        (3, 0, 1.0, 10),
        (3, 1, 1.0, 90),
    ]
