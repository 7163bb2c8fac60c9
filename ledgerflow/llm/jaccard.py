"""Exact Jaccard self-join with grouped prefix filtering (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins").

When each document's shingles are sorted by ascending frequency, two similar documents must share at least one of
their first few shingles, the prefix. The steps are:

1. Screen. A document whose prefix shingles occur nowhere else cannot match. This prunes most of a corpus.
2. Rank. The remaining texts are deduplicated into shingle sets, each sorted by exact shingle frequency.
3. Group. Sets with the same size and prefix form a group, and only groups are indexed by their prefix shingles.
4. Bucket. Each prefix shingle assigns its groups to the most promising one, its anchor. Near-duplicates share an
   anchor for most of their shingles, so a set is shuffled a few times rather than once per shingle.
5. Verify. A task filters the group pairs of one size-bounded cell, expands them to members and computes exact
   overlaps. For connected components it emits a spanning forest, never all pairs.

An oversized bucket is hash-partitioned into cells, and its anchor is replicated to each. Any set still disconnected
from the anchor is then compared with the whole bucket, tile by tile. No edge is missed, and the cost of a cluster of
near-duplicates is linear in its size. Only a large bucket that passes the filters without matching costs more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import map_texts, iter_text_slices, sanitize_text
from ledgerflow.llm.joins import BoundedLookup
from ledgerflow.llm.shingles import (
    Similarity,
    find_all_edges,
    to_list_array,
    compute_shingle_sets,
    find_spanning_edges,
)
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.frames import first_row_per_key, null_safe_join
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize, materialize_with_count, scratch_copy

_SCREEN_MARGIN_PERCENT = 15
_SHINGLES_PER_SLOT = 2_000


def similarity_components(
    documents: DataFrame, similarity: Similarity = Similarity(), cell_seats: int = 500
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` for each row of `documents`. Reads only `doc_id` and `text`.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own. A text that is null
    or has no words matches nothing. Every row is a separate document, even if its id is null or duplicated; a
    component with only null ids gets a null `component_id`. Shingles are compared by their 64-bit hashes.

    `cell_seats` sets the work per task, in slots, and never changes the result. A set uses one slot per 2,000 shingles.
    """
    unique_docs, candidates, component_lookup = _run_similarity_join(
        documents, similarity, cell_seats
    )
    labeled = component_lookup.applied_to(candidates, ["digest"], ["row"], "inner")
    component_id = F.when(F.col("size") > 0, F.col("keeper.doc_id")).otherwise(
        F.col("doc_id")
    )
    rows = unique_docs.select("doc_id", "size", "doc_id").union(
        labeled.select("doc_id", "size", component_id)
    )
    return rows.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), cell_seats: int = 500
) -> DataFrame:
    """Deduplicate to one row per component of `similarity_components`, preserving all columns.

    Keeps the row with the smallest `doc_id`, nulls last. Each row without words is its own component.
    """
    _, candidates, component_lookup = _run_similarity_join(
        documents, similarity, cell_seats
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        _digest(sanitize_text("text")).alias("digest"),
    )
    is_canonical = (F.col("keeper.digest") == F.col("digest")) & F.col(
        "keeper.doc_id"
    ).eqNullSafe(F.col("doc_id"))
    labeled = component_lookup.applied_to(
        rows, ["digest"], ["doc_id"], "left", measured_on=candidates
    )
    retained = labeled.filter((F.coalesce("size", F.lit(0)) == 0) | is_canonical)

    # A filter cannot distinguish rows that share a canonical row's id and text. Shuffle only those to deduplicate them.
    dedup_keys = ["digest", "doc_id"]
    canonical_keys = (
        component_lookup.rows.select("*", "keeper.doc_id")
        .filter((F.col("size") > 0) & is_canonical)
        .select(dedup_keys)
    )
    duplicate_keys = candidates.groupBy(dedup_keys).count().filter(F.col("count") > 1)
    duplicate_lookup = BoundedLookup.of(
        null_safe_join(canonical_keys, duplicate_keys, dedup_keys, "left_semi")
    )
    if not duplicate_lookup.count:
        return retained.select("document.*")
    hashed = rows.withColumn("draw", F.xxhash64(F.col("document").cast("string")))
    deduplicated = first_row_per_key(
        duplicate_lookup.applied_to(hashed, dedup_keys, ["draw"], "left_semi"),
        ["digest"],
        ["draw"],
    )
    unique_rows = duplicate_lookup.applied_to(
        retained, dedup_keys, dedup_keys, "left_anti", measured_on=candidates
    )
    return unique_rows.select("document.*").union(deduplicated.select("document.*"))


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity(), cell_seats: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Return `left_id, right_id, jaccard` for similar pairs of distinct texts, and `doc_id, text_id` for each row.

    A text's id is the smallest `doc_id` among its exact duplicates; a row without words keeps its own id. The number
    of pairs is quadratic in the size of a near-duplicate cluster, so prefer `similarity_components` if only the
    clusters are needed.
    """
    unique_docs, candidates = _split_by_screening(documents, similarity)
    with scratch_copy(
        _build_distinct_shingle_sets(candidates, similarity.words)
    ) as shingle_sets:
        ranked = materialize(_rank_shingles(shingle_sets, similarity))
        texts = materialize(shingle_sets.drop("shingles"))
    assignments = _assign_candidate_buckets(ranked, similarity, cell_seats).withColumn(
        "other", _explode_all_cells("cells")
    )
    tile_columns = {
        "across": F.least(_hash_to_cell("cells"), "other"),
        "down": F.greatest(_hash_to_cell("cells"), "other"),
    }
    tiles = _group_sets_by_cell(
        assignments.withColumns({**tile_columns, "node": F.col("set_id")}), ranked
    )
    edges = tiles.applyInArrow(
        lambda cell: find_all_edges(cell, similarity),
        "src long, dst long, jaccard double",
    )
    edges = edges.distinct()
    for endpoint in ("src", "dst"):
        edges = edges.join(
            texts.select("set_id", "doc_id").toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    ids = F.array_sort(F.array("src_id", "dst_id"))
    pairs = edges.select(ids[0], ids[1], "jaccard")

    text_ids = texts.filter(F.col("size") > 0).select(
        "digest", F.col("doc_id").alias("text_id")
    )
    labeled = lookup_join(
        candidates.drop("text"), text_ids, ["digest"], ["row"], "left"
    )
    rows = unique_docs.select("doc_id", "doc_id").union(
        labeled.select("doc_id", F.coalesce("text_id", "doc_id"))
    )
    return pairs.toDF("left_id", "right_id", "jaccard"), rows.toDF("doc_id", "text_id")


def _split_by_screening(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Split into provably unique documents (`doc_id, size`) and join candidates (`doc_id, text, digest, row`)."""
    documents = documents.select("doc_id", sanitize_text("text").alias("text"))
    screened = materialize(_screen_unique_documents(documents, similarity))
    candidate_ids = BoundedLookup.of(
        screened.filter(F.col("size").isNull()).select("doc_id")
    )
    candidates = candidate_ids.applied_to(
        documents, ["doc_id"], ["doc_id", "text"], "left_semi"
    )
    candidates = materialize(
        candidates.withColumns(
            {"digest": _digest("text"), "row": F.monotonically_increasing_id()}
        )
    )
    return screened.filter(F.col("size").isNotNull()), candidates


def _run_similarity_join(
    documents: DataFrame, similarity: Similarity, cell_seats: int
) -> tuple[DataFrame, DataFrame, BoundedLookup]:
    """Return both outputs of `_split_by_screening` without their texts, plus a component lookup.

    The lookup maps each digest to its `size` and to its component's canonical document, `keeper`.
    """
    unique_docs, candidates = _split_by_screening(documents, similarity)
    with scratch_copy(
        _build_distinct_shingle_sets(candidates, similarity.words)
    ) as shingle_sets:
        ranked = materialize(_rank_shingles(shingle_sets, similarity))
        components = _find_components(
            ranked,
            _assign_candidate_buckets(ranked, similarity, cell_seats),
            similarity,
            cell_seats,
        )
        texts = materialize(
            _with_component_node(shingle_sets.drop("shingles"), components)
        )
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    )
    canonical_docs = texts.groupBy("node").agg(first_doc.alias("keeper"))
    canonical_by_digest = lookup_join(
        texts, canonical_docs, ["node"], ["set_id"]
    ).select("digest", "size", "keeper")
    return unique_docs, candidates.drop("text"), BoundedLookup.of(canonical_by_digest)


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _screen_unique_documents(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `doc_id`, with a non-null `size` only if the document provably has no match.

    The proof requires as many shingles unique to the row as its prefix is long. Exact counts over one hash range
    usually find enough, at a fraction of the shuffle cost. Otherwise the document falls through to the join.
    """
    max_hash = np.uint64(
        (2**64 - 1) * min(100, 100 - similarity.percent + _SCREEN_MARGIN_PERCENT) // 100
    )

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = batch["doc_id"][row_slice]
                hashes, doc_indices = compute_shingle_sets(
                    batch["text"][row_slice], similarity.words
                )
                probes = to_list_array(
                    hashes[hashes <= max_hash],
                    doc_indices[hashes <= max_hash],
                    len(ids),
                )
                sizes = np.bincount(doc_indices, minlength=len(ids))
                yield pa.record_batch({"doc_id": ids, "size": sizes, "probes": probes})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    postings = documents.mapInArrow(
        sample_shingles, f"doc_id {id_type}, size long, probes array<long>"
    )
    by_shingle = postings.select(
        "doc_id", "size", F.explode("probes").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        F.count("*").alias("rows"),
        F.min("doc_id").alias("owner"),
        F.min("size").alias("size"),
    )
    by_document = shingle_counts.filter(F.col("rows") == 1).groupBy("owner")
    unique_counts = by_document.agg(
        F.count("*").alias("private"), F.max("size").alias("size")
    )
    is_unique = (F.col("count") == 1) & ~similarity.is_possible(
        F.col("size") - F.col("private"), F.col("size")
    )
    ids = (
        documents.groupBy("doc_id")
        .count()
        .join(unique_counts, F.col("doc_id") == F.col("owner"), "left")
    )
    return ids.select("doc_id", F.when(is_unique, F.col("size")).alias("size"))


def _build_distinct_shingle_sets(
    candidates: DataFrame, shingle_width: int
) -> DataFrame:
    """Return one row per distinct text, with its `digest`, smallest `doc_id`, `set_id`, `shingles` and set `size`."""
    texts = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("row").alias("set_id"),
        F.first("text").alias("text"),
    )
    shingles = map_texts(
        "text",
        lambda batch: to_list_array(
            *compute_shingle_sets(batch, shingle_width), len(batch)
        ),
        "array<long>",
    )
    return (
        texts.withColumn("shingles", shingles)
        .withColumn("size", F.size("shingles").cast("long"))
        .drop("text")
    )


def _rank_shingles(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sort shingles by frequency, returning `set_id, size, shared, prefix_length, group` for sets that may match.

    Shingles unique to one set rank first and cannot match, so they are dropped, shortening `shared` and its prefix.
    """
    postings = shingle_sets.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    # Both join sides come directly from a shuffle, so AQE can split the skewed partition of a very common shingle.
    with_frequency = postings.join(frequencies, "shingle")
    rare_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ranked = with_frequency.groupBy("set_id", "size").agg(rare_first.alias("shared"))
    min_overlap = F.ceil(F.col("size") * similarity.percent / 100)
    ranked = ranked.withColumn(
        "prefix_length", (F.size("shared") - min_overlap + 1).cast("int")
    )
    group_key = F.unhex(F.md5(F.struct("size", _prefix()).cast("string")))
    return ranked.filter(F.col("prefix_length") > 0).withColumn("group", group_key)


def _prefix() -> Column:
    return F.slice("shared", 1, F.col("prefix_length"))


def _assign_candidate_buckets(
    ranked: DataFrame, similarity: Similarity, cell_seats: int
) -> DataFrame:
    """Assign sets to anchor buckets, returning `anchor, set_id, seats` and the bucket's cell count, `cells`."""
    shared_count = F.size("shared").cast("long")
    ranked = ranked.withColumn("seats", F.ceil(shared_count / _SHINGLES_PER_SLOT))
    groups = ranked.groupBy(
        "group", "size", shared_count.alias("length"), _prefix().alias("prefix")
    )
    groups = groups.agg(
        F.min("set_id").alias("leader"),
        F.count("*").alias("members"),
        F.sum("seats").alias("seats"),
    )

    # Positional filter: the overlap of two sets is at most what remains of either from their first shared shingle on.
    # This gives `reach`, the maximum size of a set that can match at this posting.
    postings = groups.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")
    max_total_size = F.floor(
        (F.col("length") - F.col("position"))
        * (100 + similarity.percent)
        / similarity.percent
    )
    postings = materialize(postings.withColumn("reach", max_total_size - F.col("size")))
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(F.struct("reach", "leader")).alias("best"),
        F.min("size").alias("least"),
        F.sum("members").alias("sets"),
    )
    candidates = lookup_join(
        postings,
        shingle_stats.filter(F.col("sets") > 1),
        ["shingle"],
        ["leader", "shingle"],
    )
    candidates = candidates.filter(
        (F.col("size") <= F.col("best.reach")) & (F.col("least") <= F.col("reach"))
    )
    group_anchors = materialize(
        candidates.select(
            F.col("best.leader").alias("anchor"), "group", "seats"
        ).distinct()
    )
    group_buckets = _with_cell_count(group_anchors, "group", "cells", cell_seats).drop(
        "seats"
    )
    members = ranked.select("group", "set_id", "seats")
    return materialize(
        lookup_join(members, group_buckets, ["group"], ["set_id"]).drop("group")
    )


def _with_cell_count(
    assignments: DataFrame, id_col: str, output_col: str, cell_seats: int
) -> DataFrame:
    counts = assignments.groupBy("anchor").agg(
        F.ceil(F.sum("seats") / cell_seats).alias(output_col)
    )
    return lookup_join(assignments, counts, ["anchor"], ["anchor", id_col])


def _find_components(
    ranked: DataFrame, assignments: DataFrame, similarity: Similarity, cell_seats: int
) -> DataFrame:
    """Return `set_id, node` for each set with at least one edge, where `node` is the component id."""
    large_buckets = assignments.filter(F.col("cells") > 1)
    member_cells = assignments.select(
        "anchor", "set_id", _hash_to_cell("cells").alias("across")
    )
    anchor_cells = (
        large_buckets.select("anchor", "cells")
        .distinct()
        .select("anchor", "anchor", _explode_all_cells("cells"))
    )
    first_pass_cells = member_cells.union(anchor_cells).withColumns(
        {"down": F.lit(0), "node": F.col("set_id")}
    )
    edges = _find_verified_edges(first_pass_cells, ranked, similarity)
    components = _label_components(edges)
    if large_buckets.isEmpty():
        return components

    large_buckets = materialize(_with_component_node(large_buckets, components))
    with_anchor_component = lookup_join(
        large_buckets,
        components.toDF("anchor", "host"),
        ["anchor"],
        ["anchor", "set_id"],
        "left",
    )
    disconnected, disconnected_count = materialize_with_count(
        with_anchor_component.filter(F.col("node") != F.coalesce("host", "anchor"))
    )
    if not disconnected_count:
        return components
    disconnected = materialize(
        _with_cell_count(disconnected, "set_id", "stray_cells", cell_seats)
    )
    large_buckets = lookup_join(
        large_buckets,
        disconnected.select("anchor", "stray_cells").distinct(),
        ["anchor"],
        ["anchor", "set_id"],
    )
    columns = ("anchor", "set_id", "node")
    tiles = disconnected.select(
        *columns,
        _explode_all_cells("cells").alias("across"),
        _hash_to_cell("stray_cells").alias("down"),
    )
    tiles = tiles.union(
        large_buckets.select(
            *columns, _hash_to_cell("cells"), _explode_all_cells("stray_cells")
        )
    )
    return _label_components(
        edges.union(_find_verified_edges(tiles, ranked, similarity))
    )


def _hash_to_cell(count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(count_col))


def _explode_all_cells(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _group_sets_by_cell(cells: DataFrame, ranked: DataFrame) -> GroupedData:
    return cells.join(ranked, "set_id").groupBy("anchor", "across", "down")


def _find_verified_edges(
    cells: DataFrame, ranked: DataFrame, similarity: Similarity
) -> DataFrame:
    grouped = _group_sets_by_cell(cells, ranked)
    return materialize(
        grouped.applyInArrow(
            lambda cell: find_spanning_edges(cell, similarity), "src long, dst long"
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(F.col("src").cast("string"), F.col("dst").cast("string"))
    )
    return components.select(
        F.col("node").cast("long").alias("set_id"),
        F.col("component").cast("long").alias("node"),
    )


def _with_component_node(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "set_id", "left").withColumn(
        "node", F.coalesce("node", "set_id")
    )
