"""Groups of near duplicates, found by b-bit MinHash and confirmed on full shingle sets.

No step lists pairs:

1. One pass sketches the texts. Documents with equal sets go on as one.
2. Documents that share a band key are candidates. The smallest id of a bucket is its *anchor*, and
   all buckets of one anchor form a *neighbourhood*, so a document travels once for many bands.
3. A neighbourhood is cut into blocks of bounded size. A *tile* is a block together with the anchor.
   In each tile, signatures first rule out documents that resemble no other; only the rest have their
   texts fetched and compared. A tile returns just enough links to connect what it found alike.
4. Where a neighbourhood has several blocks, the documents that are not yet connected to its anchor
   meet all others in tiles of two blocks. That is the exact way for the rest, and it is empty for a
   group of close copies, however large.
5. If those documents are many, as the pages of one template are, their tiles would grow with the square.
   So they first form new neighbourhoods, around their rarest shingles, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.llm import minhash, workers
from gatelag.llm.arrays import RaggedArray
from gatelag.llm.components import connected_components
from gatelag.llm.minhash import JaccardSimilarity
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize

# Target block size. Long texts count as several documents, weighted by shingle count.
DOCUMENTS_PER_BLOCK = 1024
SHINGLES_PER_DOCUMENT = 1024
# Comparing a document against up to this many blocks is cheaper than sorting its shingles for prefix filtering.
FEW_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is
    marked ``kept``. Null texts and texts without words match nothing. Rows with a null id are kept and
    excluded from matching. Texts are never truncated, duplicate rows each get their document's result, other
    columns are ignored, and empty input gives empty output. ``block_documents`` only affects performance.
    """
    sketches, roots = _find_components(docs, similarity, block_documents)
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return roots.join(sketches, ["doc_id"]).select(
        "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving its columns.

    Rows with a null id or without words are kept. Rows that share an id are kept or dropped together.
    """
    _, roots = _find_components(docs, similarity, DOCUMENTS_PER_BLOCK)
    return roots.join(docs, ["doc_id"], "left_anti").to(docs.schema)


def _find_components(
    docs: DataFrame, similarity: JaccardSimilarity, block_documents: int
) -> tuple[DataFrame, Lookup]:
    """Return the sketches and a lookup from each non-root ``doc_id`` to its component's ``root``."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = workers.make_text_udf(
        similarity.sketch, minhash.SKETCH_SCHEMA, workers.CACHE_BYTES
    )("text")
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    with_first_id = _find_duplicate_values(valid_sketches, "digest", "first").join(
        valid_sketches, ["digest"]
    )
    duplicate_edges = with_first_id.filter("doc_id != first").select("doc_id", "first")
    representatives = with_first_id.filter("first IS NULL OR doc_id = first")
    banded = representatives.select(
        "doc_id", "n_shingles", "signature", F.explode("bands").alias("band")
    )
    members = _find_duplicate_values(banded, "band", "anchor").join(
        banded, ["band"], "inner"
    )
    members = materialize(members.drop("band").distinct())

    block_counts = members.groupBy("anchor").agg(
        _block_count(F.lit(True), block_documents).alias("blocks")
    )
    large_anchors = Lookup.of(block_counts.filter("blocks > 1"))
    roots = connected_components(
        _links(_build_anchor_tiles(members, large_anchors), texts, similarity).union(
            duplicate_edges
        )
    )
    if not large_anchors.table.isEmpty():
        multi_block_members = large_anchors.join(members, ["anchor"], "left_semi")
        tiles = _build_remaining_tiles(
            multi_block_members, roots, texts, similarity, block_documents
        )
        roots = connected_components(
            _links(tiles, texts, similarity).union(roots.table)
        )
    return sketches, roots.view(lambda table: table.toDF("doc_id", "root"))


def _find_duplicate_values(rows: DataFrame, column: str, min_id_col: str) -> Lookup:
    """Return the values of ``column`` shared by multiple documents, each with its smallest ``doc_id``."""
    id_ranges = rows.groupBy(column).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("largest")
    )
    return Lookup.of(
        id_ranges.filter(F.col(min_id_col) < F.col("largest")).drop("largest")
    )


def _block_count(condition: Column, block_documents: int) -> Column:
    weight = F.greatest(F.col("n_shingles") / SHINGLES_PER_DOCUMENT, F.lit(1))
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_documents)


def _build_anchor_tiles(members: DataFrame, large_anchors: Lookup) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), num_blocks))
    block_ids = F.when(
        F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(own_block)
    assigned = large_anchors.join(members, ["anchor"]).withColumn(
        "block", F.explode(block_ids)
    )
    return assigned.withColumns(
        {"tile": F.xxhash64("anchor", "block"), "label": F.col("doc_id")}
    )


def _build_remaining_tiles(
    members: DataFrame,
    roots: Lookup,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_documents: int,
) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood that may be similar and is not yet connected."""
    members = _filter_active_neighbourhoods(
        members.withColumn("leads", F.lit(True)), roots, block_documents
    )
    tiles = _pair_active_blocks(members.filter(F.col("active_blocks") <= FEW_BLOCKS))
    to_regroup = members.filter(F.col("active_blocks") > FEW_BLOCKS).select(
        "doc_id", "n_shingles", "signature"
    )
    to_regroup = Lookup.of(to_regroup.dropDuplicates(["doc_id"]))
    if to_regroup.table.isEmpty():
        return tiles
    regrouped = _group_by_prefix_filter(
        to_regroup.join(texts, ["doc_id"], "left_semi"), similarity
    )
    regrouped = _filter_active_neighbourhoods(
        to_regroup.join(regrouped, ["doc_id"], "inner"), roots, block_documents
    )
    return tiles.unionByName(_pair_active_blocks(regrouped))


def _group_by_prefix_filter(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Group texts into neighbourhoods by prefix filtering, returning ``anchor``, ``doc_id`` and ``leads``.

    Any two similar texts share a neighbourhood in which at least one has ``leads`` set. With shingles sorted
    rarest first, if two sets reach similarity t, the suffix starting at their first common shingle covers at
    least a fraction t of the larger set (probe prefix) and 2t / (1 + t) of the smaller one (index prefix).
    ``leads`` marks the index prefix. A template too small to make its pages similar never falls within it.
    """
    shingle_fn = partial(_shingle_lists, similarity)
    shingles = workers.make_text_udf(shingle_fn, "array<bigint>", workers.CACHE_BYTES)(
        "text"
    ).alias("shingles")
    shingle_sets = materialize(
        texts.dropDuplicates(["doc_id"]).select("doc_id", shingles)
    )
    postings = shingle_sets.select(
        "doc_id",
        F.array_size("shingles").cast("bigint").alias("n"),
        F.explode("shingles").alias("key"),
    )
    shared = Lookup.of(postings.groupBy("key").count().filter("count > 1")).join(
        postings, ["key"], "inner"
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "key"))
        .cast("bigint")
    )
    prefixes = shared.withColumn("left", suffix_length).filter(
        100 * F.col("left") >= similarity.percent * F.col("n")
    )
    in_index_prefix = (100 + similarity.percent) * F.col(
        "left"
    ) >= 2 * similarity.percent * F.col("n")
    prefixes = materialize(
        prefixes.select("doc_id", "key", in_index_prefix.alias("leads"))
    )
    buckets = prefixes.groupBy("key").agg(
        F.min(F.when(F.col("leads"), F.col("doc_id"))), F.count("*")
    )
    anchors = Lookup.of(
        buckets.toDF("key", "anchor", "size")
        .filter("anchor IS NOT NULL AND size > 1")
        .drop("size")
    )
    grouped = anchors.join(prefixes, ["key"], "inner").groupBy("anchor", "doc_id")
    return materialize(grouped.agg(F.bool_or("leads").alias("leads")))


def _shingle_lists(similarity: JaccardSimilarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingles(texts)
    return RaggedArray(
        shingle_sets.values.view(np.int64), shingle_sets.offsets
    ).to_lists()


def _filter_active_neighbourhoods(
    members: DataFrame, roots: Lookup, block_documents: int
) -> DataFrame:
    """Flag the ``active`` members and drop neighbourhoods that have none.

    Every missing edge has an endpoint disconnected from the anchor and an endpoint with ``leads`` set, so
    either condition covers all of them. The more selective one defines ``active`` in each neighbourhood.
    """
    for id_col, label_col in (("doc_id", "label"), ("anchor", "anchor_label")):
        label_lookup = roots.view(
            lambda table, names=(id_col, label_col): table.toDF(*names)
        )
        members = label_lookup.join(members, [id_col]).withColumn(
            label_col, F.coalesce(label_col, id_col)
        )
    is_disconnected = F.col("label") != F.col("anchor_label")
    in_index_prefix = F.col("leads")
    options = (
        F.struct(
            _block_count(condition, block_documents).alias("active_blocks"),
            _block_count(~condition, block_documents).alias("other_blocks"),
            F.lit(condition is in_index_prefix).alias("by_lead"),
        )
        for condition in (is_disconnected, in_index_prefix)
    )
    block_counts = (
        members.groupBy("anchor")
        .agg(F.least(*options).alias("chosen"))
        .select("anchor", "chosen.*")
    )
    members = Lookup.of(block_counts.filter("active_blocks > 0")).join(
        members, ["anchor"], "inner"
    )
    return members.withColumn(
        "active", F.when(F.col("by_lead"), in_index_prefix).otherwise(is_disconnected)
    )


def _pair_active_blocks(members: DataFrame) -> DataFrame:
    """Hash members into blocks, numbering active blocks first, and pair each active block with every block."""
    is_active = F.col("active")
    active_blocks = F.col("active_blocks")
    id_hash = F.xxhash64("doc_id")
    own_block = F.when(is_active, F.pmod(id_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(id_hash, "other_blocks")
    )
    num_paired_blocks = active_blocks + F.when(
        is_active, F.col("other_blocks")
    ).otherwise(0)
    paired = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    return paired.withColumn(
        "tile",
        F.xxhash64(
            "anchor", F.least(own_block, "other"), F.greatest(own_block, "other")
        ),
    )


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified edges within each tile, skipping documents already connected by the same ``label``."""
    percent = similarity.percent
    min_estimate = similarity.least_estimate

    def filter_candidates(batches: workers.Batches) -> workers.Batches:
        for rows, groups in workers.align_batches_to_groups(batches, "tile"):
            candidate_masks = _find_candidate_pairs(rows, groups, percent, min_estimate)
            yield rows.filter(
                np.concatenate([mask.any(axis=1) for mask in candidate_masks])
            )

    def verify_candidates(batches: workers.Batches) -> workers.Batches:
        for rows, groups in workers.align_batches_to_groups(
            map(_deduplicate_documents, batches), "tile"
        ):
            shingle_sets = similarity.shingles(rows["text"])
            labels = rows["label"].to_numpy()
            edges = []
            for group, mask in zip(
                groups,
                _find_candidate_pairs(rows, groups, percent, min_estimate),
                strict=True,
            ):
                edges += _find_spanning_edges(
                    shingle_sets.take(np.r_[group]), labels[group].copy(), mask, percent
                )
            yield pa.record_batch(
                list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), ["one", "other"]
            )

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile", "doc_id")

    tiles = tiles.select("tile", "doc_id", "label", "n_shingles", "signature")
    candidates = Lookup.of(
        workers.map_batches(
            partition_by_tile(tiles),
            filter_candidates,
            tiles.schema.toNullable().toDDL(),
        )
    )
    with_text = candidates.join(texts, ["doc_id"], "inner")
    return workers.map_batches(
        partition_by_tile(with_text), verify_candidates, "one bigint, other bigint"
    )


def _deduplicate_documents(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a sorted batch on ``tile`` and ``doc_id`` so that duplicate input rows do not inflate a tile."""
    tiles = rows["tile"].to_numpy()
    ids = rows["doc_id"].to_numpy()
    return rows.filter(
        np.append(True, (tiles[1:] != tiles[:-1]) | (ids[1:] != ids[:-1]))
    )


def _find_candidate_pairs(
    rows: pa.RecordBatch, groups: list[slice], percent: int, min_estimate: float
) -> Iterator[np.ndarray]:
    """Yield a mask per tile of the unconnected pairs that pass the signature and set-size filters."""
    signatures = minhash.unpack_signatures(rows["signature"])
    sizes = rows["n_shingles"].to_numpy()
    labels = rows["label"].to_numpy()
    for group in groups:
        large_enough = 100 * sizes[group, None] >= percent * sizes[group]
        estimates = minhash.estimate_similarities(signatures[group], signatures[group])
        yield (estimates >= min_estimate) & large_enough & large_enough.T & (
            labels[group, None] != labels[group]
        )


def _find_spanning_edges(
    shingle_sets: RaggedArray,
    labels: np.ndarray,
    candidate_mask: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield edges for candidate pairs that meet the exact Jaccard threshold, skipping pairs already connected."""
    shingles = pa.array(shingle_sets.values).dictionary_encode()
    shingle_sets, sizes = (
        RaggedArray(shingles.indices.to_numpy(), shingle_sets.offsets),
        shingle_sets.lengths,
    )
    in_current_set = np.zeros(len(shingles.dictionary), dtype=bool)
    for row in range(len(shingle_sets) - 1):
        candidates = row + np.flatnonzero(
            candidate_mask[row, row:] & (labels[row:] != labels[row])
        )
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row]] = True
        candidate_sets = shingle_sets.take(candidates)
        overlaps = candidate_sets.reduce(
            np.add, in_current_set.take(candidate_sets.values)
        )
        in_current_set[shingle_sets[row]] = False
        for label in set(
            labels[
                candidates[
                    100 * overlaps
                    >= percent * (sizes[row] + sizes[candidates] - overlaps)
                ]
            ].tolist()
        ):
            yield label, labels[row]
            labels[labels == label] = labels[row]
