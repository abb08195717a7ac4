"""An exact Jaccard self-join on word shingles, using parity sketches (see ``parity_sketch``).

Text is split on ASCII whitespace, with A to Z lowercased, and represented as a set of distinct
shingles. A text shorter than one shingle counts as a single shingle; a text with no words has an
empty set and matches nothing. A *link* is a pair that meets the similarity threshold. There are no
false negatives, and every link used is verified against the actual words.

1. Deduplicate identical texts into one *node*, with a sketch and segments selected by the
   pigeonhole principle.
2. Assign nodes that share a selected segment to the *group* of the smallest such node, its
   ``pivot``. Every linked pair then falls within some group, without enumerating any pairs.
3. Split each group into bounded tiles and verify a minimum spanning forest by sketch distance.
   This connects a cluster of near-duplicates with a number of checks linear in its size.
4. Compare nodes outside a group's largest component with the whole group, tile by tile, and verify
   the candidate pairs that pass the sketch filter.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import (
    BroadcastValue,
    annotate,
    join_lookup,
    restore_columns,
    set_aside,
    text_digest,
    text_slices,
)
from milepost.llm.parity_sketch import SketchScheme, Sketcher, Tile, compute_signatures
from milepost.operators.graphs import connected_components
from milepost.operators.joins import (
    broadcast_if_small,
    materialize_dimension,
    lookup,
    spread,
)
from milepost.settings import TILE_ROWS
from milepost.sources.scratch import counted, release_staged, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum number of frequent segments broadcast to all tasks. This affects segment selection, and
# therefore performance, but never the result.
_REPEATED_SEGMENTS = 250_000

# Approximate per-tile limits on the number of sketches and on their total shingle count.
_TILE_SKETCHES = 256
_TILE_SHINGLES = 1 << 23

# Approximate limit on the text size of a block. Links are counted between two blocks at a time.
_BLOCK_BYTES = 2 << 20

_GROUP_KEYS = ["band", "pivot"]
_SKETCH_SCHEMA = """size bigint, band array<int>, bits array<binary>,
    rare array<array<bigint>>, common array<array<bigint>>"""


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Each
    row is a separate document: sharing an id does not link rows, and null ids are ignored when
    choosing the component id.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    members = _with_component_id(join.members(join.components()))
    return members.select("doc_id", "n_shingles", "component_id")


def jaccard_link_counts(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the ``jaccard_components`` columns plus ``n_links``, the count of other linked rows.

    Pairs are not materialized. Identical texts are processed once, and a component's distinct texts
    are compared in bounded tiles, whose number grows quadratically with the component's size.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    components = join.components()
    neighbor_counts = join.partners(components)
    link_counts = stage(
        join.texts.join(neighbor_counts, "node", "left").selectExpr(
            "digest", "copies - 1 + zeroifnull(partners) AS n_links"
        )
    )
    members = _with_component_id(join.members(components))
    return lookup(members, link_counts, ["digest"]).selectExpr(
        "doc_id", "n_shingles", "component_id", "zeroifnull(n_links) AS n_links"
    )


def jaccard_links(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return every link between two distinct texts, as ``doc_id`` and a larger ``other_id``.

    Exact duplicates are represented by their smallest id. The output is quadratic in the number of
    near-duplicates, so prefer ``jaccard_components`` when only the clusters are needed.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    doc_ids = join.texts.select("node", "doc_id")
    return (
        join.links()
        .join(doc_ids.toDF("src", "first"), "src")
        .join(doc_ids.toDF("dst", "second"), "dst")
        .selectExpr("sort_array(array(first, second)) AS ids")
        .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, unchanged.

    Rows with no words have no links, so they are all retained.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold)
    members = join.members(join.components())
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "digest")
    representatives = (
        members.groupBy("component")
        .agg(F.min(sort_key).alias("keeper"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    texts = lookup(
        members.select("component", "digest").distinct(),
        representatives,
        ["component"],
        "inner",
    )
    df = set_aside(docs, "doc_id", "text").withColumn("digest", text_digest())
    df = join_lookup(
        df, F.col("digest"), materialize_dimension(texts.select("digest", "keeper"))
    )
    canonical = df.filter("digest = keeper.digest AND doc_id <=> keeper.doc_id")
    return restore_columns(
        df.filter("keeper IS NULL").union(canonical.dropDuplicates(["digest"])), docs
    )


class _SimilarityJoin:
    """Stages the sketches and candidate groups of a corpus and runs similarity searches on them."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        self.scheme = SketchScheme(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self.docs = docs = docs.select("doc_id", "text", text_digest().alias("digest"))

        sketcher = BroadcastValue(
            docs.sparkSession, Sketcher(self.scheme, *self._repeated_segments(docs))
        )
        sketched = annotate(
            docs, lambda texts: sketcher.get()(texts), _SKETCH_SCHEMA
        ).drop("text")
        self.rows = stage(sketched.withColumn("node", F.monotonically_increasing_id()))
        self.texts = stage(
            self.rows.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
            )
        )
        self.groups = stage(self._groups())

        # Most nodes belong to no group, so filter out their sketches before any further shuffle.
        sketches = self.rows.join(
            materialize_dimension(self.groups.select("node").distinct()), "node"
        )
        self.sketches = stage(
            sketches.selectExpr("node", "size", "inline(arrays_zip(band, bits))")
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node`` that has a link."""
        forest = self.verified(self._closest_pairs())
        cross_links = self.verified(self.pairs_between(connected_components(forest)))
        return connected_components(forest.union(cross_links))

    def links(self) -> DataFrame:
        """Return all distinct links between nodes."""
        singletons = self.texts.selectExpr("node", "node AS component")
        return self.verified(self.pairs_between(singletons))

    def partners(self, components: DataFrame) -> DataFrame:
        """Count linked rows with a different text (``partners``) per ``node`` in ``components``."""
        scheme = self.scheme
        max_rows = TILE_ROWS.get(self.rows.sparkSession)
        nodes = self.texts.join(components, "node").select(
            "digest", "node", "copies", "component"
        )
        node_texts = self.docs.join(materialize_dimension(nodes), "digest").drop(
            "doc_id", "digest"
        )
        node_texts = stage(node_texts.dropDuplicates(["node"]))
        n_blocks = F.greatest(
            F.count("*") / max_rows, F.sum(F.octet_length("text")) / _BLOCK_BYTES
        )
        block_counts = node_texts.groupBy("component").agg(
            F.least(F.ceil(n_blocks), F.count("*")).alias("blocks")
        )
        tiles = (
            lookup(
                node_texts, materialize_dimension(block_counts), ["component"], "inner"
            )
            .selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
            .selectExpr(
                "*", "least(block, other) AS low", "greatest(block, other) AS high"
            )
        )

        def count_links(rows: pa.Table) -> pa.Table:
            block = rows["block"].to_numpy()
            copies = rows["copies"].to_numpy()
            low, high = (
                np.flatnonzero(block == rows[side].to_numpy())
                for side in ("low", "high")
            )
            is_link = scheme.link_matrix(rows["text"].combine_chunks(), low, high)
            n_neighbors = np.zeros(len(rows), np.int64)
            n_neighbors[low], n_neighbors[high] = (
                is_link @ copies[high],
                copies[low] @ is_link,
            )
            return pa.table({"node": rows["node"], "partners": n_neighbors})

        partition_keys = ["component", "low", "high"]
        neighbor_counts = stage(
            spread(tiles, *partition_keys)
            .groupBy(*partition_keys)
            .applyInArrow(count_links, "node bigint, partners bigint")
            .groupBy("node")
            .agg(F.sum("partners").alias("partners"))
        )
        release_staged(node_texts)
        return neighbor_counts

    def members(self, components: DataFrame) -> DataFrame:
        """Return every input row with its ``component``.

        Call this last, as it releases the join's staged data.
        """
        rows = self.rows.selectExpr(
            "doc_id", "digest", "size AS n_shingles", "node AS row"
        )
        texts = self.texts.drop("doc_id").join(components, "node", "left")
        members = stage(
            lookup(rows, texts, ["digest"]).selectExpr(
                "doc_id",
                "digest",
                "n_shingles",
                "coalesce(component, node, row) AS component",
            )
        )
        release_staged(self.rows, self.texts, self.groups, self.sketches)
        return members

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs to true links. Only texts that appear in a pair are shuffled."""
        scheme = self.scheme
        pairs, n_pairs = counted(pairs.distinct(), keep=stage)
        if not n_pairs:
            return pairs
        endpoints = pairs.selectExpr("explode(array(src, dst)) AS node").distinct()
        digests = materialize_dimension(
            self.texts.join(endpoints, "node").select("digest", "node")
        )
        node_texts = self.docs.join(digests, "digest").select("node", "text")
        node_texts = stage(node_texts.dropDuplicates(["node"]))

        def verify_batch(*texts: pa.Array) -> dict:
            sides = (
                side.cast(pa.binary()).to_numpy(zero_copy_only=False) for side in texts
            )
            return {"is_link": list(map(scheme.are_linked, *sides))}

        text_pairs = (
            broadcast_if_small(pairs, n_pairs)
            .join(node_texts.toDF("src", "other"), "src")
            .join(node_texts.toDF("dst", "text"), "dst")
        )
        checked_pairs = annotate(text_pairs, verify_batch, "is_link boolean", "other")
        links = stage(checked_pairs.filter("is_link").select("src", "dst"))
        release_staged(pairs, node_texts)
        return links

    def pairs_between(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs from different ``components`` that pass the sketch filter."""
        scheme = self.scheme
        members = self.groups.join(components, "node", "left")
        members = members.withColumn("component", F.coalesce("component", "node"))
        unresolved = (
            members.groupBy(*_GROUP_KEYS, "component")
            .count()
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.max(F.struct("count", "component")).alias("core"),
                F.sum("count").alias("total"),
            )
            .filter("core.count < total")
            .withColumn("rows", self._blocks(F.expr("total - core.count")))
            .withColumn("columns", self._blocks(F.col("total")))
        )
        members = lookup(members, unresolved, _GROUP_KEYS, "inner").join(
            self.sketches, ["node", "band"]
        )
        probes = members.filter("component != core.component").selectExpr(
            "*",
            "true AS is_probe",
            "pmod(xxhash64(node), rows) AS tile_row",
            "explode(sequence(0, columns - 1)) AS tile_column",
        )
        targets = members.selectExpr(
            "*",
            "false AS is_probe",
            "explode(sequence(0, rows - 1)) AS tile_row",
            "pmod(xxhash64(node), columns) AS tile_column",
        )

        def find_candidates(rows: pa.Table) -> pa.Table:
            tile = Tile(scheme, rows)
            component = rows["component"].to_numpy()
            is_probe = rows["is_probe"].to_numpy()
            pairs = []
            for row in np.flatnonzero(is_probe):
                is_eligible = ~is_probe & (component != component[row])
                candidates = np.flatnonzero(
                    is_eligible & (tile.distances(row) < Tile.FAR)
                )
                pairs += [(row, candidate) for candidate in candidates]
            return tile.edges(pairs)

        tiles = probes.union(targets).drop("core", "total", "rows", "columns")
        return _find_pairs_by_tile(tiles, find_candidates, "tile_row", "tile_column")

    def _closest_pairs(self) -> DataFrame:
        """Return the edges of each tile's minimum spanning forest.

        Large groups are hash-partitioned twice, with different salts, so that the forests overlap.
        """
        scheme = self.scheme
        sizes = self.groups.groupBy(*_GROUP_KEYS).agg(
            self._blocks(F.count("*")).alias("blocks")
        )
        tiles = (
            lookup(self.groups, sizes, _GROUP_KEYS, "inner")
            .join(self.sketches, ["node", "band"])
            .selectExpr("*", "explode(sequence(1, least(blocks, 2))) AS deal")
            .selectExpr("*", "pmod(xxhash64(node, pivot, deal), blocks) AS block")
        )

        def build_spanning_forest(rows: pa.Table) -> pa.Table:
            tile = Tile(scheme, rows.sort_by("node"))
            return tile.edges(tile.closest_pairs())

        return _find_pairs_by_tile(tiles, build_spanning_forest, "deal", "block")

    def _blocks(self, n_members: Column) -> Column:
        band_capacity = F.greatest(
            F.expr(f"shiftright({_TILE_SHINGLES}L, band)"), F.lit(2)
        )
        max_rows = min(_TILE_SKETCHES, TILE_ROWS.get(self.rows.sparkSession))
        return F.ceil(n_members / F.least(band_capacity, F.lit(max_rows)))

    def _repeated_segments(self, docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures most often shared by distinct texts in a batch, with counts."""
        scheme = self.scheme

        def count_repeats(batches):
            for batch in batches:
                texts = batch["text"].unique()
                for text_slice in text_slices(texts):
                    keys = [
                        compute_signatures(scheme.sketch(shingles, band), band)
                        for shingles in scheme.shingle_sets(texts[text_slice])
                        for band in scheme.bands(len(shingles))
                    ]
                    keys = np.sort(np.concatenate([np.zeros(0, np.int64), *keys]))
                    repeated = np.unique_counts(keys[1:][keys[1:] == keys[:-1]])
                    yield pa.record_batch(list(repeated), ["signature", "repeats"])

        top_signatures = (
            docs.select("text")
            .mapInArrow(count_repeats, "signature bigint, repeats bigint")
            .groupBy("signature")
            .agg(F.sum("repeats").alias("repeats"))
            .orderBy(F.desc("repeats"), "signature")
            .limit(_REPEATED_SEGMENTS)
        )
        top_signatures = stage(top_signatures).toArrow()
        return (
            top_signatures["signature"].to_numpy(),
            top_signatures["repeats"].to_numpy(),
        )

    def _groups(self) -> DataFrame:
        nodes = self.rows.join(
            materialize_dimension(self.texts.select("node")), "node", "left_semi"
        )

        def explode_signatures(kind: str) -> DataFrame:
            node_bands = nodes.selectExpr("node", f"inline(arrays_zip(band, {kind}))")
            return node_bands.select("node", "band", F.explode(kind).alias("signature"))

        # Rare signatures have too few nodes to skew a window. Common ones can be hot keys, so they
        # are aggregated map-side and broadcast; there are at most ``_REPEATED_SEGMENTS`` of them.
        pivot = F.min("node")
        rare = explode_signatures("rare").withColumn(
            "pivot", pivot.over(Window.partitionBy("signature"))
        )
        pivots = (
            explode_signatures("common").groupBy("signature").agg(pivot.alias("pivot"))
        )
        return (
            rare.unionByName(
                explode_signatures("common").join(F.broadcast(pivots), "signature")
            )
            .filter("node != pivot")
            .selectExpr(*_GROUP_KEYS, "explode(array(node, pivot)) AS node")
            .distinct()
        )


def _with_component_id(members: DataFrame) -> DataFrame:
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["component"])


def _find_pairs_by_tile(members: DataFrame, find_pairs, *tile_keys: str) -> DataFrame:
    keys = [*_GROUP_KEYS, *tile_keys]
    return (
        spread(members, *keys)
        .groupBy(*keys)
        .applyInArrow(find_pairs, "src bigint, dst bigint")
    )
