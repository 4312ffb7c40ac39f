from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwinnow import DataError, Layout
from tabwinnow.operators import columns, encoding, scaling
from tabwinnow.operators.lookup import Lookup, apply_lookups
from tabwinnow.operators.scaling import Fit
from tabwinnow.operators.statistics import Statistics, feature_ranges
from tabwinnow.plans import normalizing
from tabwinnow.sources.tables import TableSource
from tests.helpers import INF, NAN, get_query_plan, rows_of, create_dataframe


def normalized(df, formula="minmax"):
    layout = Layout.of(df)
    return rows_of(
        columns.pack_features(
            *scaling.normalize(df, layout, Fit.of(df, layout), formula)
        )
    )


def test_frequency_ties_are_broken_by_code_point_in_both_orders(tiny, either_plan):
    dictionary_df = encoding.build_dictionary(
        encoding.category_counts(tiny, Layout.of(tiny))
    )
    assert rows_of(dictionary_df, "category") == [
        ("cat", "C", 2, 1, 0),
        ("cat", "E", 2, 2, 1),
        ("cat", "H", 4, 0, 2),
    ]


@pytest.mark.parametrize("order", ["frequent", "rare"])
def test_skewed_high_cardinality_indexes_match_reference_sort(
    spark, either_plan, order
):
    def make_category(row_id: int, modulus: int) -> str | None:
        return (
            "crowded"
            if row_id % 3 == 0
            else None if row_id % 10 == 1 else f"c{row_id * row_id % modulus}"
        )

    rows = [
        (i, make_category(i, 997), make_category(i, 401), make_category(i, 5), 0)
        for i in range(2000)
    ]
    df = create_dataframe(
        spark, rows, "row_id bigint, a string, b string, c string, class int"
    )
    indexed_df, layout = encoding.index_by_frequency(df, Layout.of(df), order)
    assert layout.texts == ()
    actual = rows_of(indexed_df)
    for column in (1, 2, 3):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        sorted_categories = sorted(
            counts,
            key=lambda value: (counts[value] * (1 if order == "rare" else -1), value),
        )
        expected_index = {
            value: position for position, value in enumerate(sorted_categories)
        }
        assert [row[column] for row in actual] == [
            expected_index.get(row[column]) for row in rows
        ]


@pytest.mark.parametrize(
    "row_key", ["id", "key"], ids=["distinct_rows", "copies_of_one_row"]
)
def test_large_lookup_distributes_skewed_key_without_broadcast(
    spark, partitioned, row_key
):
    df = spark.range(24_000, numPartitions=96).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(24_000).selectExpr("id", "-id")
    joined_df = apply_lookups(df, [Lookup("key", "found", lookup_df, 10**9)], row_key)
    assert "Broadcast" not in get_query_plan(joined_df)
    counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "found = -key AS right")
        .groupBy("task", "right")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect() if row.right]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 24_000 / 4


def test_minmax_and_shift_formulas(tiny):
    a = [0, 1, 0.5, 0.25, 1, 1, 0, 0.5]
    b = [0, 0.5, 0.75, 0.25, 0.75, 1, 0, 0.5]
    cat = [0, 1, 0, 0.5, 0, 1, 0.5, 0]
    expected = map(list, zip(a, b, cat))
    assert normalized(tiny) == [
        (i + 1, values, int(i < 2)) for i, values in enumerate(expected)
    ]
    assert normalized(tiny, "shift")[1][1] == pytest.approx([10 - 2.2, 30 - 10.2, 2])


def test_constant_and_all_missing_features(spark):
    rows = [
        (1, 5.0, 0.0, "only", NAN, True, "negative"),
        (2, 5.0, -0.0, None, -INF, False, "negative"),
    ]
    schema = "row_id int, five double, zero double, one string, none double, flag boolean, class string"
    df = create_dataframe(spark, rows, schema)
    assert [row[1] for row in normalized(df)] == [
        [0, 0, 0, None, 1],
        [0, 0, None, None, 0],
    ]
    assert [row[1] for row in normalized(df, "shift")] == [
        [-1, None, None, None, 1],
        [-1, None, None, None, 0],
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.floats(-1e300, 1e300), st.none() | st.text(max_size=3)
        ),
        max_size=12,
    )
)
def test_scaled_values_lie_between_0_and_1(spark, values):
    rows = [
        (row_id, number, text, "negative")
        for row_id, (number, text) in enumerate(values)
    ]
    df = create_dataframe(
        spark, rows, "row_id int, number double, text string, class string"
    )
    for raw, (_, scaled, _) in zip(values, normalized(df), strict=True):
        assert all(
            after is None if before is None else 0 <= after <= 1
            for before, after in zip(raw, scaled)
        )


@pytest.mark.parametrize("kept", [["a"], ["cat"]])
def test_numeric_only_and_categorical_only_tables(tiny, kept):
    df = tiny.select("row_id", *kept, "class")
    layout = Layout.of(df)
    scaled_df = scaling.normalize_with_drift(df, layout, Fit.of(df, layout))
    assert rows_of(scaled_df)[:2] == [(1, 0, 1, 0, 0), (2, 1, 1, 0, 0)]


def test_feature_ranges_lists_all_features_for_empty_table(tiny):
    empty_df, layout = tiny.limit(0), Layout.of(tiny)
    ranges_df = feature_ranges(Statistics.of(empty_df, layout), layout)
    assert rows_of(ranges_df) == [
        ("a", 0, "number", 0, None, None),
        ("b", 1, "number", 0, None, None),
        ("cat", 2, "text", 0, None, None),
    ]


def test_binarize_label_requires_exact_match(spark):
    labels = ["negative", "Negative", " negative", None, "positive"]
    rows = [(row_id, 0.0, label) for row_id, label in enumerate(labels)]
    df = create_dataframe(spark, rows, "row_id int, a double, class string")
    layout = Layout(("a",))
    assert [row[2] for row in rows_of(columns.binarize_label(df, layout))] == [
        0,
        1,
        1,
        1,
        1,
    ]
    assert [
        row[2]
        for row in rows_of(columns.binarize_label(df, layout, positive="positive"))
    ] == [0, 0, 0, 0, 1]


def test_date_columns_are_rejected_as_features(tiny):
    df = tiny.selectExpr("*", "DATE '2024-03-01' AS day")
    with pytest.raises(DataError, match="day"):
        Layout.of(df)
    assert Layout.of(df, carry=["day"]).features == ("a", "b", "cat")


def test_saved_fit_scales_new_rows_with_special_column_names(
    spark, tiny, tmp_path, either_plan
):
    column_names = ["row_id", "a.b", "features", "with `tick`", "class"]
    train_path, new_path, fit_path = (
        str(tmp_path / name) for name in ("old", "new", "fit")
    )
    tiny.toDF(*column_names).write.parquet(train_path)
    new_rows = [(9, 18.0, 0, "X", None), (10, NAN, 20, "E", "negative")]
    create_dataframe(spark, new_rows, tiny.schema.toDDL()).toDF(
        *column_names
    ).write.parquet(new_path)
    normalizing.fit_scale(spark, TableSource(train_path), fit_path)
    scaled_df = normalizing.apply_scale(
        spark, TableSource(new_path), fit_path, str(tmp_path / "out")
    ).tables["normalized"]
    assert scaled_df.columns == [*column_names, "unseen", "out_of_range"]
    assert rows_of(scaled_df) == [
        (9, 2.0, -0.25, None, 1, 1, 2),
        (10, None, 0.25, 1.0, 0, 0, 0),
    ]


def test_statistics_merge_is_idempotent_and_matches_full_fit(spark, tiny, tmp_path):
    raw_path = str(tmp_path / "raw")
    store_path = str(tmp_path / "store")
    tiny.write.parquet(raw_path)
    batches = [("first", "row_id < 4"), ("second", "row_id >= 4")] * 2
    first, second, first_replay, second_replay = (
        normalizing.merge_delivery(
            spark, TableSource(raw_path, where=predicate), name, store_path
        )
        for name, predicate in batches
    )
    full_stats = Statistics.of(tiny, Layout.of(tiny))
    assert first.report["stale"] == first_replay.report["stale"] == []
    assert (
        second.report
        == second_replay.report
        == {"deliveries": ["first", "second"], "stale": ["b", "cat"]}
    )
    assert rows_of(second_replay.tables["ranges"]) == rows_of(full_stats.ranges)
    assert rows_of(second_replay.tables["categories"], "category") == rows_of(
        full_stats.categories, "category"
    )

    normalizing.fit_from_statistics(spark, store_path, str(tmp_path / "fit"))
    fit = Fit.from_tables(
        *normalizing.read_fitted_statistics(spark, str(tmp_path / "fit"))
    )
    assert rows_of(
        columns.pack_features(*scaling.normalize(tiny, Layout.of(tiny), fit))
    ) == normalized(tiny)
    with pytest.raises(DataError, match="features of the stored statistics"):
        normalizing.merge_delivery(
            spark, TableSource(raw_path, carry=("a",)), "third", store_path
        )
