import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from casemill.llm.chosen_path import ForestConfig, find_candidate_groups
from casemill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from casemill.llm.shingles import shingle_sets, find_similar_pairs, sketch
from casemill.workspace import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import make_df, values


def reference_shingles(text, n_words):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, 1))
    } - {()}


def brute_force_clusters(texts, n_words, threshold_percent):
    shingles = [reference_shingles(text, n_words) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            merged_ids = (cluster_ids[a], cluster_ids[b])
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


@pytest.fixture(scope="module")
def texts():
    """Build a shuffled corpus covering the main near-duplicate scenarios.

    Includes a large cluster with outliers, pairs near the similarity threshold, a transitive chain,
    documents that share a passage, exact duplicates and edge-case texts.
    """
    rng = random.Random(1)
    large_cluster = [
        apply_random_edits(words(0, 100), rng.choice([1, 1, 1, 2, 3, 4]), rng)
        for _ in range(220)
    ]
    pairs = [
        apply_random_edits(words(n, 100), n_edits, rng)
        for n in range(1, 60)
        for n_edits in (0, n % 5)
    ]
    chain = [words(99, 200)[start : start + 100] for start in range(0, 100, 7)]
    shared_prefix_docs = [
        words(100, 60) + words(n, rng.randint(1, 40)) for n in range(101, 200)
    ]
    corpus = [
        " ".join(tokens)
        for tokens in (*large_cluster, *pairs, *chain, *shared_prefix_docs)
    ]
    corpus += [
        *[prose(300)] * 150,
        prose(300).upper(),
        "a b",
        "A\tb\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    corpus += [prose(301, 30_000), prose(301, 29_000)]
    return rng.sample(corpus, len(corpus))


def test_clusters_match_brute_force(spark, texts):
    assert values(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)


def test_clusters_match_brute_force_when_nodes_and_blocks_overflow(
    spark_at_scale, texts
):
    forest = ForestConfig(0.85, small_node=8)
    clusters_df = cluster_near_duplicates(
        documents(spark_at_scale, texts), shingle_words=3, forest=forest, block_texts=20
    )
    assert values(clusters_df) == brute_force_clusters(texts, 3, 85)


def test_similarity_threshold_is_inclusive_lower_bound():
    tokens = [f"w{i}" for i in range(20)]
    shingles = list(
        shingle_sets(pa.array([" ".join(tokens[:n]) for n in (20, 17, 14)]), 1)
    )
    assert list(zip(*find_similar_pairs(shingles, Fraction("0.85")))) == [(0, 1)]


def test_forest_meets_target_recall_for_pairs_at_threshold(spark):
    pairs = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(600)
        for start in (0, 10)
    ]
    signatures_df = stage(
        documents(spark, pairs)
        .select("doc_id", sketch("text", 1).signature)
        .toDF("id", "signature")
    )
    low_recall_forest = ForestConfig(0.8, recall=0.9, passes=1)
    default_forest = ForestConfig(0.8)
    assert low_recall_forest.n_trees < default_forest.n_trees
    for forest, min_pairs in ((low_recall_forest, 0.87 * 600), (default_forest, 600)):
        groups = defaultdict(set)
        for anchor, member in values(find_candidate_groups(signatures_df, forest)):
            groups[anchor].add(member)
        assert len(groups) >= min_pairs and all(
            group == {anchor, anchor + 1} for anchor, group in groups.items()
        )


def test_deduplication_keeps_smallest_id_and_preserves_columns(spark):
    text = prose(1)
    expected_rows = [
        (1, text, 7, None),
        (1, text, 7, None),
        (None, text, 7, 8),
        (4, None, 7, 8),
        (5, None, 7, 8),
    ]
    schema = "doc_id int, text string, id int, root int"
    docs_df = make_df(
        spark, [*expected_rows, (2, text, 7, 8), (3, f"{text} more", 7, 8)], schema
    )
    assert values(drop_near_duplicates(docs_df)) == values(
        make_df(spark, expected_rows, schema)
    )


def test_rejects_unsupported_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        ForestConfig(0.2)
