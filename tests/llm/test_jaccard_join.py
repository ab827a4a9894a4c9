import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import jaccard_join
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from riskloom.llm.reports import near_duplicate_groups
from riskloom.llm.shingle_sets import cheapest_match_count
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import (
    make_docs,
    replace_random_words,
    random_text,
    random_words,
    read_stored_rows,
)


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + size]) for start in starts)


def jaccard(a, b):
    overlap = len(a & b)
    return overlap and Fraction(overlap, len(a) + len(b) - overlap)


def reference_jaccard_clusters(records, size, threshold):
    min_similarity = Fraction(str(threshold))
    sets = [(doc_id, shingles(text, size)) for doc_id, text in records]
    sets_with_id = [
        (doc_id, shingle_set) for doc_id, shingle_set in sets if doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets_with_id, 2)
        if jaccard(a, b) >= min_similarity
    ]
    roots = reference_components([doc_id for doc_id, _ in sets], edges)
    return Counter(
        (doc_id, len(shingle_set), roots[doc_id]) for doc_id, shingle_set in sets
    )


def test_edge_cases_and_threshold_boundary_match_reference(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = random_text(1, 80_000)
    records = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One two"),
        (5, " one\x0bTWO\r\n"),
        (6, "one\xa0two"),
        (7, "É"),
        (8, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
        (13, long_text),
        (14, replace_random_words(long_text, 0, 900)),
        (15, random_text(2, 40)),
        (15, random_text(2, 40)),
        (16, random_text(2, 40)),
        (16, random_text(3, 40)),
        (17, random_text(3, 40)),
        (None, random_text(3, 40)),
        (-(2**62), "a\0"),
        (2**62, "a"),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("id", "shard", "size", "component_id")
    }
    actual = Counter(
        rows(
            similar_groups(
                make_docs(spark, records).withColumns(conflicting_columns), 4, 0.85
            )
        )
    )
    assert actual == reference_jaccard_clusters(records, 4, 0.85)
    assert {
        (11, 17, 10),
        (12, 16, 12),
        (5, 1, 4),
        (17, 37, 15),
        (None, 37, None),
    } <= set(actual)


@pytest.mark.parametrize("size, threshold", [(4, 0.85), (1, 0.7)])
def test_clusters_match_reference_near_threshold(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard_join, "PROBES_PER_TILE", 7)
    rng = random.Random(size)
    base_text = random_text(4, 150)
    chain_words = random_words(5, 400)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    letters = "abcdefghijklmnopqrstuv"
    texts += [" ".join(rng.sample(letters, rng.randint(6, 12))) for _ in range(400)]
    records = list(zip(rng.sample(range(10_000), len(texts)), texts))
    groups_df = similar_groups(
        make_docs(spark, records), size, threshold, shard_bytes=5000
    )
    assert Counter(rows(groups_df)) == reference_jaccard_clusters(
        records, size, threshold
    )


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    base_text = random_text(8, 120)
    records = [
        (seed, replace_random_words(base_text, seed % 90, seed % 3))
        for seed in range(120)
    ]
    canonical_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(records)}
    expected = [
        (i, j, pytest.approx(float(jaccard(a, b))))
        for (i, a), (j, b) in combinations(
            sorted(zip(canonical_ids.values(), canonical_ids)), 2
        )
        if jaccard(a, b) >= Fraction(4, 5)
    ]
    assignments = [
        (doc_id, canonical_ids[shingles(text, 5)]) for doc_id, text in records
    ]
    edges_df, members_df = similar_pairs(
        make_docs(spark, [*records, records[3], (None, base_text), (-1, None)])
    )
    assert sorted(rows(edges_df)) == expected
    assert sorted(rows(members_df)) == [
        (doc_id, canonical) for doc_id, canonical in assignments if doc_id != canonical
    ]


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    base_text = random_text(6, 300)
    records = [
        (seed, replace_random_words(base_text, seed, 2 * (seed % 3 > 0)))
        for seed in range(1500)
    ]
    assert rows(
        similar_groups(make_docs(spark, records)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) <= 1500


def test_prefix_is_extended_only_while_cost_decreases():
    assert cheapest_match_count(np.full(500, 3), 75) > 8
    assert cheapest_match_count(np.r_[np.full(77, 3), np.full(423, 10_000)], 75) == 3
    assert cheapest_match_count(np.array([5]), 1) == 1


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, node) for node in range(100, 300)),
        (7, 7),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    edges_df = local_table(spark, [*edges, (None, 900)], "a long, b long")
    with connected_components(edges_df) as roots:
        assert sorted(rows(roots)) == sorted(
            (a, b) for a, b in expected.items() if a != b
        )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(7, 200)
    records = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 0, 1)),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = make_docs(spark, records).withColumns({"_key": lit(1), "_rank": lit(2)})
    expected = [(None, text, 1, 2), (3, text, 1, 2), (5, None, 1, 2), (6, None, 1, 2)]
    assert rows(drop_near_duplicates(docs), "doc_id") == expected


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    text_a = random_text(9, 20)
    text_b = random_text(10, 20)
    distinct = [
        (None, None),
        (None, ""),
        (None, text_a),
        (0, text_b),
        (1, None),
        (1, text_a),
    ]
    duplicates = [(None, None), (None, text_a), (1, text_a), (2, text_a)] * 500
    docs = (
        make_docs(spark, distinct + duplicates)
        .repartition(4)
        .withColumn("_listed", lit(7))
    )
    deduped_df = drop_near_duplicates(docs)
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (*record, 7) for record in distinct
    )

    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(doc_id#\w+, text#.*\n.*partial_first", plan
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(make_docs(spark, [])).count() == 0
    assert drop_near_duplicates(make_docs(spark, [])).count() == 0


def test_report_matches_reference_for_all_documents(spark, data_dir):
    records = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert Counter(
        rows(near_duplicate_groups(spark, data_dir))
    ) == reference_jaccard_clusters(records, 4, 0.85)
