"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. Candidate pairs are never materialised.
Instead, documents are compared in bounded-size tiles, where one matrix product computes all exact
overlaps and only a spanning forest of the verified edges is emitted.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. A bucket's smallest id is its pivot. Each pivot is compared with the members of all its buckets,
   either in one tile, which fully resolves those buckets, or in several if they do not fit in one.
3. In these oversized buckets, members that are not yet connected still need comparing. Those that
   share too few shingles with other components to gain an edge are pruned. The rest are split into
   blocks, and each pair of blocks forms a tile unless both are in the bucket's largest component.

The cost is therefore linear for a very large cluster of near duplicates, or for a passage repeated
in many documents. Only unlinked documents that share nearly all their shingles with others cost more.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage, stage_with_count
from runlore.llm.reach import compute_reach
from runlore.llm.removal import TEXT_KEY, filter_kept_documents
from runlore.llm.shingles import (
    compute_band_keys,
    hash_shingles,
    count_shared_shingles,
    compute_similarity_sketches,
)
from runlore.llm.texts import select_id_and_text, map_texts
from runlore.operators.components import (
    connected_components,
    local_connected_components,
)
from runlore.operators.joins import (
    broadcast_keys_if_small,
    lookup_join,
    disable_broadcast,
)

BAND_WIDTH = 4
# Per-document overhead added to its shingle count, so blocks of tiny documents stay bounded too.
BASE_WEIGHT = 1000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    There are no false positives. A pair exactly at the threshold shares no bucket with probability
    at most ``max_miss``, and a more similar pair far less often; no match is lost after bucketing.
    A tile holds about twice ``block_weight`` shingles, or two documents if they are longer.

    Null or wordless texts have no shingles and match nothing. Rows with the same id are treated as
    one document, linked through any of their texts. Rows with a null id are not matched: they have
    no component and are kept. Other columns are ignored.
    """

    width: int = 5
    similarity: Fraction = Fraction(3, 4)
    max_miss: float = 1e-6
    block_weight: int = 400_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity < 1 or not 0 < self.max_miss < 1:
            raise ValueError(
                "width must be positive; similarity and max_miss lie between 0 and 1."
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``max_miss``."""
        return math.ceil(
            math.log(self.max_miss) / math.log(1 - self.similarity**BAND_WIDTH)
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (minimum id) and ``kept`` per row."""
        return self._verdicts(select_id_and_text(documents)).drop("text_key")

    def drop(self, documents: DataFrame) -> DataFrame:
        """Keep each component's first document with all columns; duplicate rows are kept once."""
        return filter_kept_documents(
            documents, self._verdicts(select_id_and_text(documents))
        )

    def _verdicts(self, texts: DataFrame) -> DataFrame:
        schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
        sketches = stage(
            map_texts(texts.selectExpr("*", TEXT_KEY), self._sketch, schema)
        )
        valid = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        shingle_sets = stage(
            valid.groupBy("fingerprint", "n_shingles", "buckets").agg(
                F.expr("min(doc_id) AS node"), F.expr("max(doc_id) AS last_copy")
            )
        )
        duplicate_sets = stage(
            shingle_sets.filter("node < last_copy").select("fingerprint", "node")
        )
        duplicates = lookup_join(
            valid.select("fingerprint", "doc_id"),
            duplicate_sets,
            ["fingerprint"],
            "doc_id",
        )
        edges = duplicates.selectExpr("node AS a", "doc_id AS b").union(
            self._links(texts, shingle_sets)
        )

        labels = connected_components(edges)
        min_ids = stage(
            labels.groupBy("component").agg(F.expr("min(node) AS component_id"))
        )
        component_ids = lookup_join(labels, min_ids, ["component"], "node")
        component_ids = stage(
            component_ids.selectExpr("node AS doc_id", "component_id")
        )
        projected = sketches.select("doc_id", "n_shingles", "text_key")
        return lookup_join(
            projected, component_ids, ["doc_id"], "text_key", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(component_id, doc_id) <=> doc_id AS kept",
            "text_key",
        )

    def _links(self, texts: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` that connect the distinct sets as all similar pairs would."""
        entries = shingle_sets.selectExpr(
            "node", "n_shingles AS size", "explode(buckets) AS bucket"
        )
        buckets = entries.groupBy("bucket").agg(
            F.expr("min(node) pivot"), F.expr("count(*) n")
        )
        shared_buckets = stage(buckets.filter("n > 1").drop("n"))
        members = stage(lookup_join(entries, shared_buckets, ["bucket"], "node"))
        candidates = stage(
            _filter_texts_by_node(texts.toDF("node", "text"), members).distinct()
        )

        pivot_groups = members.selectExpr(
            "pivot AS crowd", "node", "size", "node = pivot AS is_core"
        )
        blocks = self._seat(stage(pivot_groups.distinct()))
        edges = stage(self._confirm(blocks, candidates, rest_meets_rest=False))
        oversized = stage(
            blocks.filter("rest_blocks > 1").selectExpr("crowd AS pivot").distinct()
        )
        if oversized.isEmpty():
            return edges
        unresolved = lookup_join(members, oversized, ["pivot"], "node")
        blocks = self._seat(
            self._contenders(unresolved, connected_components(edges), candidates)
        )
        # Stage the edges: labelling in the same task would need a second Python worker per core.
        return edges.union(
            stage(self._confirm(blocks, candidates, rest_meets_rest=True))
        )

    def _contenders(
        self, members: DataFrame, labels: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the members of oversized buckets that could still connect two components.

        Sets A and B are linked when their overlap is at least s (|A| + |B|) / (1 + s). The overlap
        is bounded by A's ``reach``, the number of its shingles that occur in another component. The
        filter substitutes for B the bucket's smallest set whose own reach is sufficient.
        """
        labelled = members.join(labels, "node", "left")
        labelled = stage(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        nodes = labelled.select("node", "component").distinct()
        node_reach = compute_reach(
            _filter_texts_by_node(texts, labelled).join(nodes, "node"), self.width
        )
        numerator, denominator = self.similarity.as_integer_ratio()
        eligible = stage(
            labelled.join(node_reach, "node").filter(
                f"reach * {denominator} >= size * {numerator}"
            )
        )
        min_sizes = stage(
            eligible.groupBy("bucket").agg(F.expr("min(size) AS smallest"))
        )
        with_min_size = lookup_join(eligible, min_sizes, ["bucket"], "node")
        candidates = stage(
            with_min_size.filter(
                f"reach * {numerator + denominator} >= (size + smallest) * {numerator}"
            )
        )

        component_sizes = (
            candidates.groupBy("bucket", "component").count().groupBy("bucket")
        )
        cores = component_sizes.agg(
            F.expr("max((count, component)).component core"), F.expr("count(*) n")
        )
        return lookup_join(
            candidates, stage(cores.filter("n > 1")), ["bucket"], "node"
        ).selectExpr("bucket AS crowd", "node", "size", "component = core AS is_core")

    def _seat(self, groups: DataFrame) -> DataFrame:
        """Hash-partition each group into blocks, numbering non-core blocks before core blocks."""
        weight = (
            f"least(size + {BASE_WEIGHT}, {self.block_weight}) / {self.block_weight}"
        )
        block_counts = groups.groupBy("crowd").agg(
            F.expr(f"ceil(sum(if(is_core, 0, {weight}))) AS rest_blocks"),
            F.expr(f"ceil(sum(if(is_core, {weight}, 0))) AS core_blocks"),
        )
        node_hash = "xxhash64(node)"
        block = f"if(is_core, rest_blocks + pmod({node_hash}, core_blocks), pmod({node_hash}, rest_blocks))"
        with_counts = lookup_join(
            groups, stage(block_counts.filter("rest_blocks > 0")), ["crowd"], "node"
        )
        return with_counts.selectExpr("*", f"{block} AS block")

    def _confirm(
        self, blocks: DataFrame, texts: DataFrame, rest_meets_rest: bool
    ) -> DataFrame:
        """Build a tile for each pair of blocks to compare, and return its verified edges."""
        first_partner = "0" if rest_meets_rest else "if(is_core, 0, rest_blocks)"
        partners = (
            f"sequence({first_partner}, rest_blocks + if(is_core, 0, core_blocks) - 1)"
        )
        tiles = (
            blocks.join(disable_broadcast(texts), "node")
            .selectExpr("*", f"explode(array_remove({partners}, block)) AS partner")
            .selectExpr(
                "node", "text", "crowd", "array_sort(array(block, partner)) AS tile"
            )
        )

        def find_edges(tile: pa.Table) -> pa.Table:
            overlaps = count_shared_shingles(tile["text"].combine_chunks(), self.width)
            sizes, (numerator, denominator) = (
                overlaps.diagonal(),
                self.similarity.as_integer_ratio(),
            )
            is_similar = (
                overlaps * denominator
                >= (sizes[:, None] + sizes - overlaps) * numerator
            )
            nodes, min_ids = local_connected_components(
                tile["node"].to_numpy()[np.array(is_similar.nonzero())]
            )
            return pa.table({"a": min_ids, "b": nodes}).filter(min_ids != nodes)

        return tiles.groupBy("crowd", "tile").applyInArrow(
            find_edges, "a bigint, b bigint"
        )

    def _sketch(self, texts: pa.Array) -> tuple[list, list, list]:
        shingle_sets = hash_shingles(texts, self.width)
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingle_sets, self.bands * BAND_WIDTH),
            BAND_WIDTH,
        )
        return (
            [*map(len, shingle_sets)],
            [*map(xxhash.xxh3_128_digest, shingle_sets)],
            list(band_keys),
        )


def _filter_texts_by_node(texts: DataFrame, members: DataFrame) -> DataFrame:
    nodes = broadcast_keys_if_small(
        *stage_with_count(members.select("node").distinct())
    )
    return texts.join(nodes, "node", "left_semi")
