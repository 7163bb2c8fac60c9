"""Tests for the fixity audit of WARC replicas. All records and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.fixity import audit_replicas, build_folder_trees, build_merkle_trees
from ledgerflow.llm.warc import FileBytes, iter_segments
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

ARCHIVE_SCHEMA = "replica string, path string, content binary"


def make_warc_record(record_id, body=b"some text"):
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    headers = f"WARC-Record-ID: {record_id}\r\nWARC-Block-Digest: sha1:{digest}\r\ncontent-length: {len(body)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + body + b"\r\n\r\n"


def collect_audit_findings(trees_df, replicas):
    return collect_rows(
        audit_replicas(trees_df, replicas).select(
            "path", "replica", "finding", "offset", "record_id"
        )
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_corruption_at_any_offset_is_isolated_to_one_record(pack):
    records = [
        pack(make_warc_record("a", b"quotes WARC/1.0\r\n and \x1f\x8b\x08")),
        pack(make_warc_record("b", b"")),
        pack(make_warc_record("c")),
    ]
    content = b"".join(records)
    starts = [0, *accumulate(map(len, records))]
    assert [(s.offset, s.sound, s.record_id) for s in iter_segments(content)] == list(
        zip(starts, [True] * 3, "abc")
    )
    for offset in range(len(content)):
        segments = list(
            iter_segments(
                content[:offset]
                + bytes([content[offset] ^ 0x55])
                + content[offset + 1 :]
            )
        )
        assert [0, *accumulate(s.length for s in segments)] == [
            *(s.offset for s in segments),
            len(content),
        ]
        intact_spans = {
            (start, stop - start)
            for start, stop in zip(starts, starts[1:])
            if not start <= offset < stop
        }
        assert intact_spans <= {(s.offset, s.length) for s in segments if s.sound}


def test_reads_very_large_compressed_record():
    [segment] = iter_segments(
        gzip.compress(make_warc_record("large", bytes(40 << 20)), 1)
    )
    assert (segment.sound, segment.record_id) == (True, "large")


@pytest.mark.parametrize("size", [100, 40 << 20])
def test_detects_pre_compression_corruption_at_any_size(size):
    intact = make_warc_record("a", bytes(size))
    altered = intact[:-9] + b"?" + intact[-8:]
    truncated = intact[:-9]
    unterminated = intact[:-1] + b"?"
    invalid_length = intact.replace(f"length: {size}".encode(), b"length: " + b"9" * 18)
    members = [
        gzip.compress(record, 1)
        for record in (altered, truncated, unterminated, invalid_length, intact)
    ]
    tracemalloc.start()
    segments = [
        (s.length, s.sound, s.record_id) for s in iter_segments(b"".join(members))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segments == list(zip(map(len, members), [False] * 4 + [True], "aaaaa"))
    assert peak_bytes < 16 << 20


def test_streams_file_without_loading_largest_record_into_memory(tmp_path):
    records = [
        make_warc_record("small"),
        make_warc_record("large", bytes(150 << 20)),
        b"junk",
        gzip.compress(make_warc_record("last")),
    ]
    (tmp_path / "x.warc").write_bytes(b"".join(records))
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "x.warc")) as warc_file:
        segments = [
            (s.length, s.sound, s.record_id)
            for s in iter_segments(FileBytes(warc_file))
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segments == list(
        zip(
            map(len, records),
            [True, True, False, True],
            ["small", "large", None, "last"],
        )
    )
    assert peak_bytes < 60 << 20


def test_finds_next_record_after_long_corrupt_region():
    for corrupt_length in range((1 << 20) - 12, (1 << 20) + 12):
        content = FileBytes(
            pa.BufferReader(bytes(corrupt_length) + make_warc_record("a"))
        )
        assert [(s.offset, s.sound) for s in iter_segments(content)] == [
            (0, False),
            (corrupt_length, True),
        ]


def test_merkle_trees_from_files_match_trees_from_bytes(spark, tmp_path):
    rng = random.Random(3)
    large_warc = b"".join(
        gzip.compress(make_warc_record(i, rng.randbytes(1_500_000)), 1)
        for i in range(14)
    )
    files = {
        "large.warc.gz": large_warc,
        "cut.warc.gz": large_warc[:-9],
        "many.warc.gz": make_warc_record("a") * 10_001,
        "e.warc.gz": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    from_bytes_df = build_merkle_trees(
        table(spark, ARCHIVE_SCHEMA, [("a", *file) for file in files.items()])
    )
    from_files_df = build_folder_trees(
        spark, {"a": str(tmp_path), "gone": str(tmp_path / "gone")}
    )
    assert (
        from_files_df.count() == from_bytes_df.count() > 10_001
        and from_files_df.exceptAll(from_bytes_df).isEmpty()
    )


def test_audit_locates_each_type_of_corruption(spark, no_broadcast):
    records = [
        make_warc_record(f"r{i:02}", bytes([65 + i]) * 40_000) for i in range(40)
    ]
    full_warc = b"".join(records)
    record_size = len(records[0])
    short_warc = full_warc[: 3 * record_size]
    corrupt_warc = (
        full_warc[: 30 * record_size + 999]
        + b"?"
        + full_warc[30 * record_size + 1000 :]
    )
    files = {
        "fine": (short_warc, short_warc, short_warc),
        "rotten": (full_warc, corrupt_warc, full_warc),
        "cut": (short_warc, short_warc, short_warc[: 2 * record_size]),
        "grown": (short_warc, short_warc + records[3], short_warc),
        "forged": (
            short_warc,
            short_warc,
            short_warc[: 2 * record_size] + make_warc_record("r02", b"other"),
        ),
        "shifted": (short_warc[record_size:], short_warc, short_warc),
        "tied": (records[0], records[1], None),
        "junk": (b"junk", b"junk", b"junk"),
        None: (b"", b"", b""),
    }
    rows = [
        (replica, path, content)
        for path, contents in files.items()
        for replica, content in zip("abc", contents)
    ]
    trees_df = build_merkle_trees(
        with_conflicting_columns(
            table(spark, ARCHIVE_SCHEMA, [*rows, rows[4], (None, "fine", b"x")])
        )
    )
    expected_failures = [
        ("rotten", "b", "corrupt", 30 * record_size, "r30"),
        ("cut", "c", "missing", 2 * record_size, "r02"),
        ("grown", "b", "extra", 3 * record_size, "r03"),
        ("forged", "c", "altered", 2 * record_size, "r02"),
        ("shifted", "a", "missing", 0, "r00"),
        ("shifted", "a", "moved", 0, "r01"),
        ("shifted", "a", "moved", record_size, "r02"),
        ("tied", "a", "disputed", 0, "r00"),
        ("tied", "b", "disputed", 0, "r01"),
        ("tied", "c", "absent", None, None),
        *[("junk", replica, "corrupt", 0, None) for replica in "abc"],
    ]
    intact_files = {(path or "", replica) for replica, path, _ in rows} - {
        failure[:2] for failure in expected_failures
    }
    assert_same_rows(
        collect_audit_findings(trees_df, "abc"),
        expected_failures + [(*file, "intact", None, None) for file in intact_files],
    )


def test_folder_audit_skips_subtrees_with_matching_digests(spark, tmp_path):
    first = make_warc_record("first", bytes(50_000))
    second = make_warc_record("second")
    for replica, content in {
        "a": first + second,
        "b": first + second.replace(b"some", b"more"),
    }.items():
        (tmp_path / replica / "day").mkdir(parents=True)
        (tmp_path / replica / "day" / "x.warc").write_bytes(content)
    trees_df = build_folder_trees(
        spark, {replica: str(tmp_path / replica) for replica in "ab"}, "*.warc"
    )
    # Make the first record's leaf digests differ across replicas while their parent nodes still match.
    tampered_digest = F.when(
        F.col("record_id") == "first", F.col("replica").cast("binary")
    )
    trees_df = trees_df.withColumn("digest", F.coalesce(tampered_digest, "digest"))
    expected = [
        ("day/x.warc", "a", "intact", None, None),
        ("day/x.warc", "b", "corrupt", len(first), "second"),
    ]
    assert_same_rows(collect_audit_findings(trees_df, "ab"), expected)


def test_empty_input_returns_no_findings(spark):
    assert (
        collect_audit_findings(
            build_merkle_trees(table(spark, ARCHIVE_SCHEMA, [])), ["a"]
        )
        == []
    )
