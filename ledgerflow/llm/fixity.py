"""Fixity audit of replicated WARC archives using Merkle trees.

The leaves of a file's tree are its record hashes. Each parent node hashes, in order, the children that start within
one offset range, and the ranges nest up to the root. The ranges are fixed, so the trees of all replicas have the same
shape. An audit compares the roots and descends only into mismatched nodes. It needs only the trees, not the files,
so each site can hash its own replica, and an earlier tree can serve as an additional replica.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.warc import Content, FileBytes, iter_chunks, iter_segments
from ledgerflow.scratch import materialize
from ledgerflow.sources.folders import FileFolder, FileListing

# Log2 of the width of a node's offset range at each level, from the records (level 0) to the root.
RANGE_BITS = (0, 15, 20, 25, 62)
ROOT_LEVEL = len(RANGE_BITS) - 1

_NODES_PER_BATCH = 10_000
_NODE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "path": pa.string(),
        "level": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "sound": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Build a Merkle tree for each `replica, path, content` row, partitioned by level. Does not shuffle.

    Each node has `replica, path, offset, length, digest, sound, level`, and leaves also have `record_id, target_uri`.
    `sound` is true if every record under the node passes its own checksums. Other input columns are ignored. A null
    replica or path is treated as "", files with null content are skipped, and an empty file has only a root node.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                replica, path, content = (value.as_py() for value in row)
                yield from _iter_node_batches(replica, path, memoryview(content))

    files = archives.select("replica", "path", "content").where(
        F.col("content").isNotNull()
    )
    nodes = files.fillna("", ["replica", "path"]).mapInArrow(
        hash_files, from_arrow_schema(_NODE_SCHEMA)
    )
    return materialize(nodes, partition_by=["level"])


def build_folder_trees(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = "*.warc.gz"
) -> DataFrame:
    """Build Merkle trees for the WARC files under each replica's folder, as in `build_merkle_trees`.

    A missing or empty folder yields no rows. Files are hashed as they are streamed, so they may exceed task memory.
    """

    def hash_file(
        replica: str, file_info: dict, stream: pa.NativeFile
    ) -> Iterator[pa.RecordBatch]:
        return _iter_node_batches(replica, file_info["path"], FileBytes(stream))

    trees = []
    for replica, path in folders.items():
        folder = FileFolder(path, pattern)
        listing = FileListing.of(folder, folder.files(spark))
        trees.append(
            listing.map_files(
                partial(hash_file, replica), from_arrow_schema(_NODE_SCHEMA)
            )
        )
    return materialize(reduce(DataFrame.union, trees), partition_by=["level"])


def audit_replicas(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the given replicas of each file, returning `path, replica, finding, offset, length, record_id, target_uri`.

    A file with no faults gets one `intact` row, and a file missing from a replica gets one `absent` row. Otherwise
    there is a row for each offset where the replica differs from the valid version held by the most replicas:

    - `corrupt`: the bytes do not parse as a record or fail its checksums, even if all replicas agree on them.
    - `altered`: a valid but different record. `missing`: no record starts here. `extra`: an unexpected record does.
    - `moved`: the record is intact, but earlier damage has shifted it to this offset.
    - `disputed`: valid versions are tied, so every replica that holds one is reported.

    The id and URI come from the expected record, if known. Duplicate rows count once. Trees of other replicas are
    ignored.
    """
    trees = trees.where(F.col("replica").isin(*replicas))
    roots = materialize(
        _collect_node_versions(trees.where(F.col("level") == ROOT_LEVEL))
    )
    mismatched = roots.withColumn(
        "holders", F.array_distinct("versions.replica")
    ).where(_has_mismatch())
    for level in reversed(range(ROOT_LEVEL)):
        bits = RANGE_BITS[level + 1]
        parents = mismatched.select(
            "path", F.shiftright("offset", bits).alias("range"), "holders"
        )
        children = trees.where(F.col("level") == level).withColumn(
            "range", F.shiftright("offset", bits)
        )
        mismatched = _collect_node_versions(
            children.join(materialize(parents), ["path", "range"]), "holders"
        ).where(_has_mismatch())

    faults = materialize(_merge_moved_records(_classify_faults(mismatched)))
    expected_files = roots.select(
        "path", "versions", F.explode(F.lit(sorted(set(replicas)))).alias("replica")
    )
    replica_root = F.get(_current_replica_versions(), 0)
    file_findings = expected_files.join(
        faults.select("path", "replica").distinct(), ["path", "replica"], "left_anti"
    ).select(
        "path",
        "replica",
        F.when(replica_root.isNull(), "absent").otherwise("intact").alias("finding"),
        replica_root["length"].alias("length"),
    )
    return faults.unionByName(file_findings, allowMissingColumns=True)


def _iter_node_batches(
    replica: str, path: str, content: Content
) -> Iterator[pa.RecordBatch]:
    nodes = ((replica, path, *node) for node in _iter_tree_nodes(content))
    while batch := list(islice(nodes, _NODES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_NODE_SCHEMA)


def _iter_tree_nodes(content: Content) -> Iterator[tuple]:
    """Yield `level, offset, length, digest, sound, record_id, target_uri` per node. Hash inputs start with the level."""
    nodes = []
    for segment in iter_segments(content):
        digest = hashlib.sha256(b"\0")
        for chunk in iter_chunks(
            content, segment.offset, segment.offset + segment.length
        ):
            digest.update(chunk)
        nodes.append((segment.offset, segment.length, digest.digest(), segment.sound))
        yield 0, *nodes[-1], segment.record_id, segment.target_uri
    for level, bits in enumerate(RANGE_BITS[1:], start=1):
        ranges = [
            (index << bits, list(group))
            for index, group in groupby(nodes, lambda node: node[0] >> bits)
        ]
        nodes = [
            _build_parent_node(level, offset, children)
            for offset, children in ranges or [(0, [])] * (level == ROOT_LEVEL)
        ]
        yield from ((level, *node, None, None) for node in nodes)


def _build_parent_node(level: int, offset: int, children: list[tuple]) -> tuple:
    digest = hashlib.sha256(
        bytes([level])
        + b"".join(child[0].to_bytes(8, "big") + child[2] for child in children)
    )
    return (
        offset,
        sum(child[1] for child in children),
        digest.digest(),
        all(child[3] for child in children),
    )


def _collect_node_versions(nodes: DataFrame, *extra_keys: str) -> DataFrame:
    """Group nodes by path and offset, collecting each replica's version into `versions`."""
    version = F.struct(
        "replica", "digest", "length", "sound", "record_id", "target_uri"
    )
    return nodes.groupBy("path", "offset", *extra_keys).agg(
        F.sort_array(F.collect_set(version)).alias("versions")
    )


def _current_replica_versions() -> Column:
    return F.filter("versions", lambda version: version["replica"] == F.col("replica"))


def _has_mismatch() -> Column:
    has_missing_replica = F.size(F.array_distinct("versions.replica")) < F.size(
        "holders"
    )
    return (
        has_missing_replica
        | (F.size(F.array_distinct("versions.digest")) > 1)
        | F.array_contains("versions.sound", False)
    )


def _classify_faults(leaves: DataFrame) -> DataFrame:
    """Pick the expected version of each mismatched leaf by plurality vote, and classify each replica's fault."""
    valid_versions = F.filter("versions", lambda version: version["sound"])

    def count_votes(version: Column) -> Column:
        return F.size(
            F.filter(valid_versions, lambda other: other["digest"] == version["digest"])
        )

    leaves = leaves.withColumn(
        "most",
        F.coalesce(F.array_max(F.transform(valid_versions, count_votes)), F.lit(0)),
    )
    leaves = leaves.withColumn(
        "winners",
        F.filter(valid_versions, lambda version: count_votes(version) == F.col("most")),
    )
    missing_count = F.size("holders") - F.size(F.array_distinct("versions.replica"))
    rows = leaves.withColumn("replica", F.explode("holders"))
    rows = rows.withColumn("own", F.explode_outer(_current_replica_versions()))

    is_unexpected = (missing_count > F.col("most")) | (F.col("most") == 0)
    is_tied = F.size("winners") > F.col("most")
    finding = (
        F.when(F.col("own").isNull(), F.when(~is_unexpected, "missing"))
        .when(~F.col("own.sound"), "corrupt")
        .when(is_unexpected, "extra")
        .when(is_tied, "disputed")
        .when(F.col("own.digest") != F.get("winners", 0)["digest"], "altered")
    )
    expected = F.when(
        ~is_unexpected & (~is_tied | F.col("own").isNull()), F.get("winners", 0)
    )
    classified = rows.select(
        "path",
        "replica",
        finding.alias("finding"),
        "offset",
        "own",
        expected.alias("expected"),
    )
    return materialize(classified.where(F.col("finding").isNotNull()))


def _merge_moved_records(faults: DataFrame) -> DataFrame:
    """Report a record expected at one offset but found at another as a single `moved` row at its actual offset."""

    def select_digests(version_col: str, flag_col: str) -> DataFrame:
        return faults.select(
            "path", "replica", f"{version_col}.digest", F.lit(True).alias(flag_col)
        ).distinct()

    join_keys = ["path", "replica", "digest"]
    rows = faults.withColumn("digest", F.col("own.digest")).join(
        select_digests("expected", "is_due_elsewhere"), join_keys, "left"
    )
    rows = rows.withColumn("digest", F.col("expected.digest")).join(
        select_digests("own", "is_held_elsewhere"), join_keys, "left"
    )

    def build_finding(finding: Column, record: Column, length: Column) -> Column:
        id_fields = [record[name].alias(name) for name in ("record_id", "target_uri")]
        return F.struct(
            finding.alias("finding"), "offset", length.alias("length"), *id_fields
        )

    actual = F.col("own")
    expected = F.col("expected")
    has_moved = F.col("is_due_elsewhere").isNotNull()
    is_missing = expected.isNotNull() & F.col("is_held_elsewhere").isNull()
    present_finding = F.when(
        has_moved, build_finding(F.lit("moved"), actual, actual["length"])
    ).when(
        actual.isNotNull(),
        build_finding(
            F.col("finding"),
            F.when(is_missing, expected).otherwise(actual),
            actual["length"],
        ),
    )
    missing_finding = F.when(
        is_missing & (actual.isNull() | has_moved),
        build_finding(F.lit("missing"), expected, expected["length"]),
    )
    return rows.select(
        "path",
        "replica",
        F.inline(F.array_compact(F.array(present_finding, missing_finding))),
    )
