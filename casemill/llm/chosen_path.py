"""Candidate generation for a set similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). All sets start at
the root of each of several trees. A node samples ``1 / similarity`` signature positions on average and routes
each set to the child for its MinHash token at each position. A similar pair therefore shares one child in
expectation at every depth, while dissimilar pairs separate quickly. Large nodes are split further, and small
nodes are compared exhaustively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.batches import to_flat_bytes
from casemill.llm.key_filter import KeyBloomFilter
from casemill.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES, merge_components
from casemill.operators.joins import join_salted
from casemill.workspace import stage

_HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ForestConfig:
    """Tree parameters. ``recall`` applies to a pair exactly at the threshold whose nodes stay large to full depth."""

    similarity: float
    recall: float = 0.9995
    small_node: int = 128
    # Node sizes are counted once per pass, after this many levels. A pass needs a shuffle; a level does not.
    levels_per_pass: int = 3
    passes: int = 3

    def __post_init__(self):
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def fork_share(self) -> float:
        """The fraction of nodes that sample a second position."""
        return 1 / self.similarity - 1

    @property
    def agreement_odds(self) -> np.ndarray:
        """The binomial probabilities that a pair at the threshold has 0, 1, 2, ... matching tokens."""
        n, p = SIGNATURE_TOKENS, self.similarity
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds), (1 - self.recall) / 100)
        )

    @property
    def n_trees(self) -> int:
        """The minimum number of independent trees needed to reach the target recall."""
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        miss_prob = np.zeros_like(match_rate)
        for _ in range(self.levels_per_pass * self.passes):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss_prob * (
                1 - self.fork_share + self.fork_share * branch_miss_prob
            )
        miss_prob[: self.least_agreement] = 1
        match_pmf = self.agreement_odds
        return next(n for n in count(1) if match_pmf @ miss_prob**n <= 1 - self.recall)


def find_candidate_groups(signatures_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``(anchor, id)`` groups of potentially similar sets, given materialized ``(id, signature)`` rows.

    A group's anchor is its smallest id. Groups may overlap and are never expanded into pairs. A node that is
    still large at full depth contains near-identical sets and is returned as a group without comparison.
    """
    sets_df = signatures_df.withColumn(
        "nodes", F.sequence(F.lit(1).cast("long"), F.lit(config.n_trees))
    )
    is_large = F.col("size") > config.small_node
    pass_dfs = []
    for _ in range(config.passes):
        sets_df = stage(
            sets_df.withColumn(
                "nodes", _expand_nodes(F.col("nodes"), F.col("signature"), config)
            )
        )
        pass_dfs.append(
            _drop_singleton_nodes(
                sets_df.select("id", F.explode("nodes").alias("node"))
            )
        )
        large_df = pass_dfs[-1].filter(is_large)
        if large_df.isEmpty():
            break
        sets_df = sets_df.drop("nodes").join(
            large_df.groupBy("id").agg(F.collect_list("node").alias("nodes")), "id"
        )
    small_df = reduce(DataFrame.union, pass_dfs).filter(~is_large)
    return (
        _compare_small_nodes(small_df, signatures_df, config)
        .union(large_df.select("anchor", "id"))
        .distinct()
    )


def _expand_nodes(nodes: Column, signature: Column, config: ForestConfig) -> Column:
    """Return the nodes a set reaches from its current nodes in one pass. A node id is the hash of its path."""

    def get_child(node: Column, branch: int) -> Column:
        position = F.pmod(F.hash(node, F.lit(branch)), F.lit(SIGNATURE_TOKENS))
        return F.xxhash64(
            node,
            F.lit(branch),
            F.substring(signature, position * TOKEN_BYTES + 1, TOKEN_BYTES),
        )

    def get_children(node: Column) -> Column:
        is_fork = (
            F.pmod(F.xxhash64(node), F.lit(_HASH_BUCKETS))
            < config.fork_share * _HASH_BUCKETS
        )
        return F.when(
            is_fork, F.array(get_child(node, 0), get_child(node, 1))
        ).otherwise(F.array(get_child(node, 0)))

    for _ in range(config.levels_per_pass):
        nodes = F.flatten(F.transform(nodes, get_children))
    return nodes


def _drop_singleton_nodes(members_df: DataFrame) -> DataFrame:
    """Drop members of single-member nodes, and add each node's ``size`` and its smallest id as ``anchor``."""
    nodes_df = members_df.groupBy("node").agg(
        F.count("*").alias("size"), F.min("id").alias("anchor")
    )
    nodes_df = stage(nodes_df.filter(F.col("size") > 1))
    return stage(
        join_salted(
            KeyBloomFilter(nodes_df, "node").possible(members_df),
            nodes_df,
            ["node"],
            "size",
            "id",
        )
    )


def _compare_small_nodes(
    members_df: DataFrame, signatures_df: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compare signatures pairwise within each small node, and group the sets that have enough matching tokens.

    Nodes with the same anchor are processed in one task, so a signature is shuffled once for all of them.
    An anchor belongs to a bounded number of nodes, each of bounded size.
    """
    min_matches = config.least_agreement

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch["sets"].flatten()
            ids = sets.field("id").to_numpy()
            tokens = (
                to_flat_bytes(sets.field("signature"))[0]
                .view(f"<u{TOKEN_BYTES}")
                .reshape(len(ids), -1)
            )
            nodes = sets.field("nodes").flatten().to_numpy()
            order = np.argsort(nodes)
            nodes = np.append(nodes[order], 0)
            rows = pc.list_parent_indices(sets.field("nodes")).to_numpy()[order]
            labels = np.arange(len(ids))
            positions = np.arange(len(rows))
            for gap in count(1):
                positions = positions[
                    (positions + gap < len(rows))
                    & (nodes[positions] == nodes[positions + gap])
                ]
                if not len(positions):
                    break
                for chunk in np.array_split(positions, len(positions) // 50_000 + 1):
                    unmerged = chunk[labels[rows[chunk]] != labels[rows[chunk + gap]]]
                    left, right = rows[unmerged], rows[unmerged + gap]
                    is_similar = (
                        np.count_nonzero(tokens[left] == tokens[right], axis=1)
                        >= min_matches
                    )
                    merge_components(labels, left[is_similar], right[is_similar])
            is_grouped = np.bincount(labels, minlength=len(ids))[labels] > 1
            yield pa.record_batch(
                {"anchor": ids[labels[is_grouped]], "id": ids[is_grouped]}
            )

    return (
        members_df.repartition("id")
        .groupBy("id", "anchor")
        .agg(F.collect_list("node").alias("nodes"))
        .join(signatures_df, "id")
        .groupBy("anchor")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "signature", "nodes"))).alias(
                "sets"
            )
        )
        .mapInArrow(compare_batches, "anchor long, id long")
    )
