"""Self-join documents on the Jaccard similarity of their word n-grams, with Bayesian pruning.

1. Exact duplicates are collapsed into one *node*, which has a MinHash signature.
2. Nodes that share a signature band go to the same LSH bucket. A skewed bucket is split into blocks, and
   each pair of blocks forms a *tile* of bounded size, so no bucket is truncated or overloads a single task.
3. Within a tile, signatures are compared a few values at a time, and unlikely pairs are pruned. Each pair
   is assigned to its first matching band, so it is evaluated once without shuffling pairs.
4. Only the remaining candidates' texts are shuffled to their tiles for exact verification.

Pairs exist only as arrays inside tasks: a tile emits one row per node. For n distinct but mutually similar
texts, exact link counts still take O(n^2) comparisons, distributed across all tasks. Deduplication needs only
the clusters, so it skips pairs that are already connected and stays linear on such input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import (
    build_list_array,
    group_by_parent_index,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    record,
    iter_chunk_slices,
)
from fundlake.llm.bloom import might_contain, build_bloom_filter
from fundlake.llm.minhash import BayesianMinHash
from fundlake.llm.shingles import Shingles
from fundlake.llm.tasks import (
    document_key,
    map_groups,
    apply_text_kernel,
    row_id,
    text_or_empty,
    unique_column_name,
)
from fundlake.operators.components import connected_components
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize

_BUCKET_KEYS = ("band", "bucket")
_TILE_KEYS = (*_BUCKET_KEYS, "low", "high")
_PAIRS_PER_BATCH = 2**17

# Builds result rows from a batch of tiles and its links (left row, right row, similarity).
ResultBuilder = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.StructArray
]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts are linked if their `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    There are no false positives. A link exactly at the threshold is missed with a probability of a few
    times `tolerance`, and a stronger one far less often. Each block of a bucket holds about `block_texts`
    texts, or fewer if they exceed `block_shingles` shingles; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    block_texts: int = 512
    block_shingles: int = 2**19


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are linked directly or transitively. For each row, return `doc_id` and:

    - `class_id`: the smallest ID in its cluster;
    - `n_links`: the number of other rows it is linked to, including exact duplicates;
    - `n_copies`: the number of linked rows with identical words;
    - `n_linked_texts`: the number of distinct texts among the remaining linked rows.

    Words are lowercased before comparison. A text shorter than one shingle, including an empty one, is linked
    only to its exact duplicates. A row with a null text or ID has no links and uses its own ID as `class_id`.
    Repeated rows count as exact duplicates, other columns are ignored, and empty input yields empty output.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, config, scratch)
        spanning_links = join.spanning_links(join.facing_all_blocks())
        degrees = spanning_links.groupBy("node").agg(
            F.sum("links").alias("links"), F.sum("texts").alias("texts")
        )
        with_counts = join.per_row(
            join.classes(spanning_links).join(degrees, "node", "left")
        ).fillna(0, ["links", "texts"])
        count_exprs = (
            "copies - 1 + links AS n_links",
            "copies - 1 AS n_copies",
            "texts AS n_linked_texts",
        )
        return materialize(
            with_counts.selectExpr("key.doc_id", "class_id", *count_exprs)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster (see `cluster_near_duplicates`), with all its columns."""
    key_col = unique_column_name(docs, "duplicate")
    with ScratchDir(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, config, scratch)
        spanning_links = join.spanning_links(join.facing_own_block())
        clusters = join.classes(spanning_links)
        remaining_assignments = join.facing_other_classes(clusters)
        if remaining_assignments is not None:
            clusters = join.classes(
                spanning_links.union(join.spanning_links(remaining_assignments))
            )
        duplicates = join.per_row(clusters).filter(
            "copies > 1 OR key.doc_id <> class_id"
        )
        duplicate_keys = duplicates.groupBy(F.col("key").alias(key_col)).agg(
            F.expr("bool_and(key.doc_id = class_id) AS leads"),
            F.expr("count(*) AS repeats"),
        )
        duplicate_keys = materialize(duplicate_keys.filter("NOT leads OR repeats > 1"))
    join_condition = document_key() == F.col(key_col)
    unique_docs = docs.join(duplicate_keys.select(key_col), join_condition, "left_anti")
    repeated_keys = duplicate_keys.filter("leads").select(key_col)
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(repeated_keys, join_condition, "left_semi")
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every linked pair of distinct texts as (doc_id, other_id, jaccard), with the smaller ID first.

    Exact duplicates are represented by their smallest ID. Edge cases are handled as in `cluster_near_duplicates`.
    """

    def build_pairs(
        tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.StructArray:
        return record(
            one=tiles["key"].take(left), other=tiles["key"].take(right), jaccard=jaccard
        )

    with ScratchDir(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, config, scratch)
        pairs = join.links(
            join.facing_all_blocks(),
            build_pairs,
            "one {key}, other {key}, jaccard double",
        )
        id_exprs = (
            "least(one, other).doc_id AS doc_id",
            "greatest(one, other).doc_id AS other_id",
        )
        return materialize(pairs.selectExpr(*id_exprs, "jaccard"))


class _SimilarityJoin:
    """The intermediate tables and stages of one similarity join.

    Block *assignments* determine which nodes are compared: a row (band, bucket, node, block, facing) assigns
    a node to the tiles formed by pairing its `block` with each block in `facing`.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, scratch: ScratchDir
    ) -> None:
        self._docs = docs
        self._similarity = config
        self._scratch = scratch
        self._sketches = scratch.save(_sketches(docs, config))
        self._nodes = scratch.save(_nodes(self._sketches))
        self._members = scratch.save(self._bucket_members())

    def facing_all_blocks(self) -> DataFrame:
        return self._members.withColumn("facing", F.expr("sequence(0, blocks - 1)"))

    def facing_own_block(self) -> DataFrame:
        return self._members.withColumn("facing", F.array("block"))

    def facing_other_classes(self, clusters: DataFrame) -> DataFrame | None:
        """Return assignments for all pairs in skewed buckets, except pairs within a bucket's largest cluster.

        Nodes outside that cluster get their own blocks, numbered first, and the largest cluster is compared
        only against those blocks. Returns None if there are no such pairs.
        """
        skewed_members = self._scratch.save(
            self._members.filter("blocks > 1").join(
                clusters.select("node", "class_id"), "node"
            )
        )
        cluster_loads = skewed_members.groupBy(*_BUCKET_KEYS, "class_id").agg(
            F.sum("load").alias("load")
        )
        largest_cluster = F.expr("max(struct(load, class_id)) AS main")
        buckets = cluster_loads.groupBy(*_BUCKET_KEYS).agg(
            largest_cluster, F.expr("sum(load) AS total")
        )
        mixed_buckets = buckets.filter("total > main.load").select(
            *_BUCKET_KEYS,
            F.col("main.class_id").alias("main_id"),
            self._blocks_for("main.load").alias("main_blocks"),
            self._blocks_for("total - main.load").alias("rest_blocks"),
        )
        if mixed_buckets.isEmpty():
            return None
        members = salted_join(
            skewed_members, mixed_buckets, _BUCKET_KEYS, by="node"
        ).withColumn("is_main", F.expr("class_id = main_id"))
        return members.selectExpr(
            *_BUCKET_KEYS,
            "node",
            "if(is_main, rest_blocks + pmod(hash(node), main_blocks), pmod(hash(node), rest_blocks)) AS block",
            "sequence(0, rest_blocks - 1 + if(is_main, 0, main_blocks)) AS facing",
        )

    def links(
        self, assignments: DataFrame, build_result: ResultBuilder, schema: str
    ) -> DataFrame:
        """Prune the assigned pairs, verify the rest exactly, and pass the links to `build_result`.

        In the output `schema`, `{key}` is a placeholder for the document key type.
        """
        with_signatures = assignments.join(
            self._nodes.select("node", "signature"), "node"
        )
        tiles = with_signatures.withColumn("other", F.explode("facing")).selectExpr(
            *_BUCKET_KEYS,
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "node",
            "signature",
        )
        candidates = _generate_candidates(tiles, self._similarity).join(
            self._nodes.select("node", "key", "copies"), "node"
        )
        candidate_texts = _with_texts(self._scratch.save(candidates), self._docs)
        return _verify_candidates(
            candidate_texts,
            self._similarity,
            build_result,
            schema.format(key=dict(candidate_texts.dtypes)["key"]),
        )

    def spanning_links(self, assignments: DataFrame) -> DataFrame:
        schema = "node bigint, key {key}, root {key}, links bigint, texts bigint"
        return self._scratch.save(
            self.links(assignments, _summarize_components, schema)
        )

    def classes(self, spanning_links: DataFrame) -> DataFrame:
        """Return every node with the `class_id` of its cluster."""
        roots = connected_components(spanning_links.select("key", "root")).toDF(
            "key", "root"
        )
        nodes = self._nodes.select("node", "digest", "copies", "key").join(
            roots, "key", "left"
        )
        return nodes.selectExpr(
            "node", "digest", "copies", "coalesce(root, key).doc_id AS class_id"
        )

    def per_row(self, clusters: DataFrame) -> DataFrame:
        """Return the `key` of every input row, joined with its node's columns from `clusters`."""
        rows = salted_join(
            self._sketches.select("row", "key", "digest"),
            clusters,
            ["digest"],
            by="row",
            how="left",
        )
        return rows.fillna({"copies": 1}).withColumn(
            "class_id", F.coalesce("class_id", "key.doc_id")
        )

    def _bucket_members(self) -> DataFrame:
        """Assign each node a `block` in each of its buckets. Singleton buckets, the vast majority, are dropped."""
        min_load = self._similarity.block_shingles // self._similarity.block_texts
        load = F.greatest("shingles", F.lit(min_load)).alias("load")
        entries = self._nodes.select(
            "node", load, F.posexplode("signature").alias(*_BUCKET_KEYS)
        )
        num_blocks = self._blocks_for("sum(load)").alias("blocks")
        buckets = entries.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), num_blocks
        )
        members = salted_join(
            entries, buckets.filter("size > 1").drop("size"), _BUCKET_KEYS, by="node"
        )
        # Block assignments vary by band, so intra-block links alone are enough to connect a large cluster.
        return members.withColumn("block", F.expr("pmod(hash(node, band), blocks)"))

    def _blocks_for(self, load_expr: str) -> Column:
        return F.expr(f"int(ceil(({load_expr}) / {self._similarity.block_shingles}))")


def _sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, signature and word digest. The digest is null if the ID or text is null."""
    minhash = BayesianMinHash(config.threshold, config.tolerance)

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles = Shingles(texts, config.shingle_words)
        bands = minhash.sign(shingles.hashes(), shingles.offsets).ravel()
        signatures = build_list_array(np.arange(len(texts) + 1) * minhash.bands, bands)
        return record(
            digest=shingles.digests(), shingles=shingles.counts, signature=signatures
        )

    schema = "digest binary, shingles bigint, signature array<bigint>"
    sketches = docs.select(
        document_key().alias("key"),
        F.expr("doc_id IS NOT NULL AND text IS NOT NULL AS takes_part"),
        apply_text_kernel(sketch_batch, schema).alias("sketch"),
    )
    digest = F.expr("if(takes_part, sketch.digest, NULL) AS digest")
    return sketches.select(
        row_id(), "key", digest, "sketch.shingles", "sketch.signature"
    )


def _nodes(sketches: DataFrame) -> DataFrame:
    shared_cols = [F.first(name).alias(name) for name in ("shingles", "signature")]
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *shared_cols
    ).withColumn("node", row_id())


def _generate_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each tile's nodes left after pruning, with their position (`place`) and those of later `partners`."""
    minhash = BayesianMinHash(config.threshold, config.tolerance)

    def prune_pairs(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.StructArray:
        signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
        starts, sizes = _get_candidate_ranges(rows, offsets)
        candidate_pairs = []
        for chunk in iter_chunk_slices(sizes, _PAIRS_PER_BATCH):
            pairs = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk]), ranges(
                starts[chunk], sizes[chunk]
            )
            candidate_pairs.append(
                minhash.prune(
                    signatures,
                    *_deduplicate_band_pairs(
                        signatures, rows["band"].to_numpy(), *pairs
                    ),
                )
            )
        left, right = map(np.concatenate, zip(*candidate_pairs))

        is_candidate = np.zeros(len(rows), bool)
        is_candidate[left] = is_candidate[right] = True
        output_indices = sizes_to_offsets(is_candidate)
        positions = (
            output_indices[:-1]
            - output_indices[offsets[offsets_to_parent_indices(offsets)]]
        ).astype(np.int32)
        candidate_cols = {
            name: rows[name].filter(is_candidate) for name in (*_TILE_KEYS, "node")
        }
        partners = group_by_parent_index(
            output_indices[left], output_indices[-1], positions[right]
        )
        return record(
            **candidate_cols, place=positions[is_candidate], partners=partners
        )

    schema = "band int, bucket bigint, low int, high int, node bigint, place int, partners array<int>"
    return map_groups(tiles, _TILE_KEYS, ["block"], prune_pairs, schema)


def _get_candidate_ranges(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's candidate range as (start, size): later rows in a single-block tile, else the higher block."""
    low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
    tile_indices = offsets_to_parent_indices(offsets)
    is_low = block == low
    tile_starts = offsets[tile_indices]
    tile_ends = offsets[tile_indices + 1]
    high_block_starts = (
        tile_starts
        + np.bincount(tile_indices[is_low], minlength=len(offsets))[tile_indices]
    )
    starts = np.where(
        low == high,
        np.arange(len(rows)) + 1,
        np.where(is_low, high_block_starts, tile_ends),
    )
    return starts, tile_ends - starts


def _deduplicate_band_pairs(
    signatures: np.ndarray, bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already match in a band earlier than their bucket's band."""
    for earlier_band in range(bands.max()):
        band_hashes = signatures[:, earlier_band]
        keep_mask = (band_hashes[left] != band_hashes[right]) | (
            bands[left] <= earlier_band
        )
        left, right = left[keep_mask], right[keep_mask]
    return left, right


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    bloom_filter = build_bloom_filter(candidates.select(F.xxhash64("key")))
    filtered_docs = docs.select(document_key().alias("key"), "text").filter(
        might_contain(bloom_filter, F.xxhash64("key"))
    )
    candidate_texts = candidates.join(filtered_docs.dropDuplicates(["key"]), "key")
    return candidate_texts.select(
        *_TILE_KEYS, "place", "partners", "node", "key", "copies", text_or_empty()
    )


def _verify_candidates(
    candidates: DataFrame,
    config: SimilarityConfig,
    build_result: ResultBuilder,
    schema: str,
) -> DataFrame:
    def verify_pairs(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.StructArray:
        left = np.repeat(
            np.arange(len(rows)), rows["partners"].value_lengths().to_numpy()
        )
        right = (
            offsets[offsets_to_parent_indices(offsets)][left]
            + rows["partners"].flatten().to_numpy()
        )
        jaccard = Shingles(rows["text"], config.shingle_words).jaccard(left, right)
        is_linked = jaccard >= config.threshold
        return build_result(rows, left[is_linked], right[is_linked], jaccard[is_linked])

    return map_groups(candidates, _TILE_KEYS, ["place"], verify_pairs, schema)


def _summarize_components(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.StructArray:
    """Return, per tile and linked node, the counts of linked rows and texts and the smallest key in its component."""
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    text_counts = np.bincount(sources, minlength=len(rows))
    link_counts = np.bincount(
        sources, rows["copies"].to_numpy()[targets], len(rows)
    ).astype(np.int64)
    sorted_indices = pc.sort_indices(rows["key"].field("doc_id")).to_numpy()
    ranks = np.argsort(sorted_indices)
    roots = rows["key"].take(
        sorted_indices[
            _find_connected_components(len(rows), ranks[left], ranks[right])[ranks]
        ]
    )
    return record(
        node=rows["node"],
        key=rows["key"],
        root=roots,
        links=link_counts,
        texts=text_counts,
    ).filter(text_counts > 0)


def _find_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
