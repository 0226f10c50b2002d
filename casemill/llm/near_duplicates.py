"""Near-duplicate document clustering.

Documents with identical shingle sets are deduplicated first. Chosen-path trees then generate candidate groups,
and every edge is verified on the full sets. Each task emits only the edges needed to connect a cluster.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.chosen_path import ForestConfig, find_candidate_groups
from casemill.llm.key_filter import KeyBloomFilter, bloom_anti_join
from casemill.llm.shingles import (
    merge_components,
    shingle_sets,
    find_similar_pairs,
    sketch,
)
from casemill.operators.components import find_connected_components
from casemill.operators.joins import join_salted
from casemill.workspace import new_temp_path, scratch, stage

# Candidates are verified in tiles of at most two blocks. These are the target bytes and maximum texts per block.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1000


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(similarity=0.8),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, and ``component_id``, the smallest id in its cluster.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least
    ``forest.similarity``. There are no false positives; ``ForestConfig.recall`` bounds the false negative
    rate. Null texts and texts without words are never linked. Neither are rows with a null id, which get
    a null ``component_id``. Rows that share an id are treated as one document, but each produces an output
    row. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    output_path = new_temp_path(docs.sparkSession, "near-duplicates")
    with scratch(docs.sparkSession):
        return stage(
            _cluster_texts(texts, shingle_words, forest, block_texts), output_path
        ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the full rows of the smallest id in each cluster. ``options`` are passed to ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(docs, id_column, **options)
    duplicates = clusters.filter(F.col(id_column) != F.col("component_id"))
    return bloom_anti_join(
        docs,
        duplicates.select(F.col(id_column).cast(docs.schema[id_column].dataType)),
        id_column,
    )


def _cluster_texts(
    texts: DataFrame, shingle_words: int, forest: ForestConfig, block_texts: int
) -> DataFrame:
    sketches = stage(
        texts.select("id", sketch("text", shingle_words).alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    distinct_sets = stage(
        sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_copies"),
            F.first("signature").alias("signature"),
        )
    )
    groups = stage(
        find_candidate_groups(distinct_sets.select("id", "signature"), forest)
    )
    edges = _CandidateVerifier(
        groups, texts, shingle_words, Fraction(str(forest.similarity)), block_texts
    ).links()

    clusters = distinct_sets.join(
        find_connected_components(edges), F.col("id") == F.col("node"), "left"
    )
    clusters = clusters.filter((F.col("n_copies") > 1) | F.col("root").isNotNull())
    clusters = stage(
        clusters.select(
            "fingerprint", "n_copies", F.coalesce("root", "id").alias("root")
        )
    )
    assigned = join_salted(
        sketches.drop("signature"), clusters, ["fingerprint"], "n_copies", "id", "left"
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return assigned.select("id", "n_shingles", component_id.alias("component_id"))


class _CandidateVerifier:
    """Compares the full shingle sets of all candidates that share a group and are not yet known to be connected.

    A candidate's ``hub`` is the smallest anchor among its groups. Near duplicates almost always share a
    hub, so grouping by hub sends most texts to a single task, regardless of how many trees matched them.
    """

    def __init__(
        self,
        groups: DataFrame,
        texts: DataFrame,
        shingle_words: int,
        similarity: Fraction,
        block_texts: int,
    ):
        self._groups = groups
        self._compare = _make_tile_comparator(shingle_words, similarity)
        hubs = groups.groupBy("id").agg(F.min("anchor").alias("hub"))
        block_fraction = F.greatest(
            F.octet_length("text") / BLOCK_BYTES, F.lit(1 / block_texts)
        )
        self._candidates = stage(
            KeyBloomFilter(groups, "id")
            .possible(texts)
            .join(hubs, "id")
            .withColumn("blocks", block_fraction)
        )

    def links(self) -> DataFrame:
        hub_sizes = self._candidates.groupBy("hub").agg(
            F.count("*").alias("size"), F.sum("blocks").alias("n_blocks")
        )
        large_hubs = stage(hub_sizes.filter(F.col("n_blocks") > 2))
        if large_hubs.isEmpty():
            return self._link_parties(
                self._candidates.select(
                    "id", "blocks", _party_struct("hub", connected=False)
                )
            )

        known_edges = find_connected_components(self._link_crowds(large_hubs))
        members = stage(
            self._candidates.drop("text").join(
                known_edges, F.col("id") == F.col("node"), "left"
            )
        )
        component_sizes = members.groupBy("root").agg(
            F.count("*").alias("size"), F.sum("blocks").alias("n_blocks")
        )
        members = join_salted(members, component_sizes, ["root"], "size", "id", "left")
        is_large = F.col("n_blocks") > 0.5
        party = F.when(is_large, _party_struct("root", connected=True)).otherwise(
            _party_struct("hub", connected=False)
        )
        return self._link_parties(
            members.select("id", "blocks", party.alias("party"))
        ).union(known_edges)

    def _link_crowds(self, large_hubs: DataFrame) -> DataFrame:
        """Connect most of each oversized hub in linear time by hash-partitioning it into blocks with two seeds."""
        members = join_salted(self._candidates, large_hubs, ["hub"], "size", "id")
        tiles = [
            F.xxhash64("hub", F.lit(seed), _assign_block(F.col("n_blocks"), seed))
            for seed in (1, 2)
        ]
        return self._compare(
            members.select(F.explode(F.array(*tiles)).alias("tile"), "id", "text")
        )

    def _link_parties(self, parties: DataFrame) -> DataFrame:
        """For each pair of parties, compare the members that share a candidate group, block by block.

        A ``party`` is either a hub, which is also compared with itself, or a large component, which is already
        connected and needs no self-comparison. ``meeting`` is the key of a pair, and host and guest are its
        left and right sides.
        """
        members = stage(self._groups.join(parties, "id"))
        parties_by_anchor = members.groupBy("anchor").agg(
            F.count("*").alias("size"), F.collect_set("party").alias("parties")
        )
        pair_members = stage(
            join_salted(members, parties_by_anchor, ["anchor"], "size", "id")
            .select("id", "blocks", "party", F.explode("parties").alias("other"))
            .filter((F.col("party") != F.col("other")) | ~F.col("party.connected"))
            .select(
                "id",
                "blocks",
                F.xxhash64(
                    F.least("party", "other"), F.greatest("party", "other")
                ).alias("meeting"),
                (F.col("party") <= F.col("other")).alias("is_host"),
                (F.col("party") >= F.col("other")).alias("is_guest"),
            )
            .distinct()
        )
        pair_sizes = pair_members.groupBy("meeting").agg(
            F.count("*").alias("size"),
            F.ceil(F.sum(F.when(F.col("is_host"), F.col("blocks")))).alias(
                "host_blocks"
            ),
            F.ceil(F.sum(F.when(F.col("is_guest"), F.col("blocks")))).alias(
                "guest_blocks"
            ),
        )
        pair_members = join_salted(
            pair_members, stage(pair_sizes), ["meeting"], "size", "id"
        ).drop("blocks")

        # Host blocks are numbered from 0 up and guest blocks from -1 down. A self-comparison uses only host blocks.
        block = F.when(F.col("is_host"), _assign_block(F.col("host_blocks"))).otherwise(
            -1 - _assign_block(F.col("guest_blocks"))
        )
        other_blocks = F.when(
            F.col("is_guest"), F.sequence(F.lit(0), F.col("host_blocks") - 1)
        )
        other_blocks = other_blocks.otherwise(
            F.sequence(F.lit(-1), -F.col("guest_blocks"))
        )
        tiles = F.transform(
            other_blocks,
            lambda other: F.xxhash64(
                "meeting", F.least(block, other), F.greatest(block, other)
            ),
        )
        pair_members = pair_members.join(self._candidates.select("id", "text"), "id")
        return self._compare(
            pair_members.select(F.explode(tiles).alias("tile"), "id", "text")
        )


def _party_struct(key_column: str, connected: bool) -> Column:
    return F.struct(
        F.col(key_column).alias("name"), F.lit(connected).alias("connected")
    ).alias("party")


def _assign_block(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(n_blocks))


def _make_tile_comparator(shingle_words: int, similarity: Fraction):
    """Return a function mapping ``(tile, id, text)`` rows to edges from each id to the smallest connected id in its tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        labels = np.arange(len(tile))
        sets = list(shingle_sets(tile["text"].combine_chunks(), shingle_words))
        merge_components(labels, *find_similar_pairs(sets, similarity))
        is_linked = ids != ids[labels]
        return pa.table({"node": ids[is_linked], "root": ids[labels[is_linked]]})

    return lambda tiles: tiles.groupBy("tile").applyInArrow(
        compare_tile, "node long, root long"
    )
