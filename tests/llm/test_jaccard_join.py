import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabwinnow import limits
from tabwinnow.llm import components, queries, queries_sql, tiles
from tabwinnow.llm.chosen_path import ChosenPath
from tabwinnow.llm.cores import link_cores
from tabwinnow.llm.jaccard_join import drop_near_duplicates, link_similar
from tabwinnow.llm.shingles import intersection_sizes
from tests.helpers import assert_same_rows, run_sql, create_dataframe
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    sort_rows,
    split_words,
)


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def brute_force_clusters(
    texts: list[str | None], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    tokenized_texts = (split_words((text or "").lower()) for text in texts)
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        for words in tokenized_texts
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    labels = label_connected_components(len(shingle_sets), edges)
    degrees = np.bincount(np.int64(edges).ravel(), minlength=len(shingle_sets))
    return [
        (n, label, int(degrees[n]), labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]


def apply_word_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] += str(rng.randrange(1000))
    return " ".join(words)


def test_jaccard_join_matches_reference_sql(spark, sf_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sf_dir).toArrow(),
        run_sql(queries_sql.SIMILARITY_CLUSTERS_SQL, sf_dir),
    )


def test_skewed_buckets_are_split_and_tiled_without_missing_or_duplicate_links(
    spark, partitioned, configure
):
    configure({limits.TASK_BYTES.setting: 64 * limits.KIB})
    rng = random.Random(0)
    loose_cluster_text = generate_text(1, 120)
    tight_cluster_text = generate_text(2, 400)
    shared_prefix = generate_text(3, 60)
    texts = [
        apply_word_edits(loose_cluster_text, rng.randint(0, 4), rng) for _ in range(120)
    ]
    texts += [apply_word_edits(tight_cluster_text, 1, rng) for _ in range(60)]
    texts += [
        f"{shared_prefix} {generate_text(10 + n, rng.randint(1, 60))}"
        for n in range(100)
    ]
    texts += [texts[7]] * 140
    rng.shuffle(texts)
    result_df = link_similar(
        create_corpus_from_texts(spark, texts).repartition(3),
        search=ChosenPath(bucket_limit=30),
    )
    assert sort_rows(result_df) == sort_rows(brute_force_clusters(texts))


def test_counts_each_link_once_across_core_non_core_and_duplicate_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 16)
    rng = random.Random(3)
    base_text = generate_text(9, 200)
    shared_prefix = generate_text(10, 300)
    texts = [
        apply_word_edits(base_text, num_edits, rng)
        for num_edits in [1] * 90 + [2, 3, 4, 5] * 8
    ]
    texts += [f"{shared_prefix} {suffix}" for suffix in range(70)] + texts[::5]
    result_df = link_similar(
        create_corpus_from_texts(spark, texts), search=ChosenPath(bucket_limit=30)
    )
    assert sort_rows(result_df) == sort_rows(brute_force_clusters(texts))


def test_core_contains_only_sets_within_half_the_distance_threshold_of_centre(spark):
    shingle_sets = [
        [*range(shift, 100), *range(1000 * n, 1000 * n + shift)]
        for n, shift in enumerate([0, 0, 0, 5, 6], 1)
    ]
    bucket_members_df = create_dataframe(
        spark,
        [(n, n + 1, shingles, 7, 5, 500) for n, shingles in enumerate(shingle_sets)],
        "set_id bigint, copies bigint, shingles array<bigint>, name bigint, members bigint, elements bigint",
    )
    assert sort_rows(link_cores(bucket_members_df, 0.8)) == [
        (0, 9, 0),
        (1, 8, 0),
        (2, 7, 0),
        (3, 6, 0),
    ]


@pytest.mark.parametrize("fringe", [0, 10])
def test_tile_assignments_scale_linearly_with_core_size(spark, fringe):
    core_size = 100 * tiles.SETS_PER_BLOCK
    members_df = spark.range(core_size + fringe).selectExpr(
        *(
            "id AS set_id",
            "id AS row_key",
            "1 AS copies",
            "1 AS size",
            "X'00' AS sketch",
            f"id < {core_size} AS in_core",
        ),
        f"array(named_struct('members', {core_size + fringe}, 'elements', {core_size + fringe}, 'name', 7L)) AS buckets",
    )
    assert tiles.assign_tiles(members_df).count() == (
        core_size + 101 * fringe if fringe else 0
    )


def test_handles_short_empty_and_long_texts_and_similarity_at_threshold(spark):
    words = generate_text(4, 14).split()
    long_text = generate_text(5, 150_000)
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
    ]
    texts += [
        long_text,
        long_text[:-50_000],
        long_text[:500_000] + generate_text(6, 70_000),
    ]
    result_df = link_similar(create_corpus_from_texts(spark, texts))
    assert collect_sorted_by_id(result_df, "class_id") == [
        0,
        0,
        2,
        3,
        3,
        3,
        6,
        6,
        8,
        9,
        9,
        11,
    ]
    assert sort_rows(result_df) == sort_rows(brute_force_clusters(texts))


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first = generate_text(7, 100)
    second = generate_text(8, 100)
    docs = create_corpus(
        spark,
        [
            (2, first),
            (2, first),
            (None, first + " more"),
            (3, "x " + first),
            (None, second),
        ]
        * 2,
    )
    assert sort_rows(drop_near_duplicates(docs)) == sort_rows(
        [(2, first), (None, second)]
    )


def test_meets_target_recall_for_pairs_at_threshold(spark):
    num_pairs = 600
    search = ChosenPath(threshold=0.5, recall=0.8, max_rounds=1)
    texts = [
        " ".join(f"w{n}x{word}" for word in range(shift, shift + 150))
        for n in range(num_pairs)
        for shift in (0, 50)
    ]
    recall = np.mean(
        collect_sorted_by_id(
            link_similar(create_corpus_from_texts(spark, texts), 1, search), "n_links"
        )
    )
    assert search.recall - 0.05 <= recall < 1


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPath(threshold=1.0).runs
        < ChosenPath(recall=0.9).runs
        < ChosenPath(recall=0.9999).runs
    )
    with pytest.raises(ValueError):
        ChosenPath(recall=1.0)


def test_intersection_sizes_count_shared_elements():
    rng = random.Random(1)
    sets = [set(rng.sample(range(40), rng.randint(0, 30))) for _ in range(12)]
    sizes = intersection_sizes(pa.array([list(elements) for elements in sets]))
    assert all(
        sizes[i, j] == sizes[j, i] == len(a & b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = label_connected_components(400, edges)
    root_by_node = dict(
        components.find_component_roots(
            create_dataframe(spark, edges, "one bigint, other bigint")
        ).collect()
    )
    assert [root_by_node.get(node, node) for node in range(400)] == expected

    adjacency = np.zeros((400, 400), bool)
    adjacency[tuple(np.transpose(edges))] = True
    assert components.label_components(adjacency | adjacency.T).tolist() == expected
