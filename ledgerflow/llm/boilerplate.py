"""Extract the main text of web pages using a suffix array over each host's pages.

The token streams of a host's distinct pages are concatenated and their suffixes sorted. Adjacent suffixes that share
a prefix but come from different pages indicate a long repeat. Text blocks covered by such repeats are removed as
boilerplate, and unique runs of text are kept.

Repetition alone produces both false positives and false negatives, so two corrections are applied:

- Articles get copied and quote each other. A covered block is therefore removed only if its slot (its position in the
  page layout) is covered on most pages, excluding near-duplicate pages.
- Ads and reader comments differ on every page, and a single-page host has no repeats. A unique run is therefore also
  removed if its markup identifies it as non-article content, or if it contains only links. If the markup identifies
  only a title, the article extends from there to the end of the element that holds the host's longest unique runs.

A host that is too large for one task is partitioned into shards, each with its own suffix array. Token windows are
matched across shards and slot statistics are aggregated per host, so every decision is based on the whole host.

Hashes of all windows would be twice the size of the pages. Shards therefore first exchange anchors: short keys that
are always equal for identical windows and usually equal for overlapping ones. A window whose anchor is unique to one
shard cannot occur in another, so only the remaining windows are compared by hash. Each page is parsed once and
shuffled once.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    is_run_start,
    compress_text,
    mix_hashes,
    split_words,
    decompress_texts,
)
from ledgerflow.llm.joins import BoundedLookup
from ledgerflow.llm.markup import ARTICLE, CHROME, MAIN, Block, Container, PageParser
from ledgerflow.llm.shared_keys import (
    ENCODED_KEYS_SCHEMA,
    shared_key_mask,
    encode_key_buckets,
    match_keys,
)
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize

_BYTES_PER_ROW = 100
_BLOCK_COVERAGE_THRESHOLD = 0.8
_DUPLICATE_PAGE_THRESHOLD = 0.85
# Minimum number of non-duplicate pages and minimum repeat coverage for a slot to count as part of the template.
_TEMPLATE_SLOT_THRESHOLDS = (2, 0.7)
_ARTICLE_TEMPLATE_SLOT_THRESHOLDS = (4, 0.9)
_TRUSTED_ARTICLE_THRESHOLD = 0.2
# A slot's longest unique runs if its covered blocks are all kept, kept only inside an article, or all removed.
_RUN_COLUMNS = ("run_if_content", "run_if_template", "run_if_template_in_article")
_SLOT_SUM_COLUMNS = ("witnesses", "covered", "size", *_RUN_COLUMNS)
# Maximum rows per page to send to its shard. More would skew the shard, so those rows get their text through a join.
_ROWS_PER_PAGE = 16
# Header of a parsed page: the hash of its HTML and the size of its compressed blocks.
_PAGE_HEADER_FORMAT = "<QI"
_BLOCK_FIELDS = 8


def extract_main_text(
    pages: DataFrame, *, repeat_tokens: int = 8, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Return `page_id, url, text, n_chars` for each row of `page_id, url, html`. Other columns are ignored.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with one space.
    A page that is null or has no main text yields "". Duplicate rows are preserved but count as one page. Pages whose
    URL is null or has no host are compared with each other.

    A repeat is at least `repeat_tokens` tokens (words and tags) long. A host with more than `shard_bytes` of HTML is
    processed in shards of that size. Each page is still compared with all pages of its host, using 64-bit hashes
    across shards.
    """
    host = F.lower(
        F.regexp_extract("url", r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + _BYTES_PER_ROW
    pages_df = pages.select(
        "page_id",
        "url",
        "html",
        size.alias("size"),
        F.coalesce(host, F.lit("")).alias("host"),
    )
    pages_df = pages_df.withColumn("host_hash", F.xxhash64("host"))
    shard_counts_df = pages_df.groupBy("host_hash").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("shards")
    )
    large_hosts = BoundedLookup.of(shard_counts_df.filter(F.col("shards") > 1))

    def join_large_hosts(df: DataFrame, how: str) -> DataFrame:
        return large_hosts.applied_to(
            df.drop("size"), ["host_hash"], ["page_id", "url"], how
        )

    texts_df = _extract_small_hosts(
        join_large_hosts(pages_df, "left_anti").withColumn(
            "html", compress_text("html")
        ),
        repeat_tokens,
        shard_bytes,
    )
    if large_hosts.count:
        digest = F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256))
        hashed_df = pages_df.withColumns(
            {"digest": digest, "page_hash": F.xxhash64("host", "html")}
        )
        texts_df = texts_df.union(
            _extract_large_hosts(
                join_large_hosts(hashed_df, "inner"), repeat_tokens, shard_bytes
            )
        )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def _extract_small_hosts(
    pages: DataFrame, repeat_tokens: int, shard_bytes: int
) -> DataFrame:
    """Return `page_id, url, text` for the compressed pages of hosts that each fit in a single task."""

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Duplicate rows cannot be split across partitions, so store only their count.
        row_counts: Counter[tuple] = Counter()
        for batch in batches:
            row_counts.update(
                zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html")))
            )
        page_ids, urls, compressed_html = zip(*row_counts)
        encoded_pages = pa.array(compressed_html).dictionary_encode()
        texts = pa.array(
            extract_host_texts(
                list(decompress_texts(encoded_pages.dictionary)), repeat_tokens
            )
        ).take(encoded_pages.indices)
        id_batch = pa.record_batch(
            [page_ids, urls], schema=batch.select(["page_id", "url"]).schema
        )
        result = id_batch.append_column("text", texts)
        end_offsets = np.cumsum(list(row_counts.values()))
        batch_size = max(
            1,
            4
            * shard_bytes
            // (pc.max(pc.binary_length(texts)).as_py() + _BYTES_PER_ROW),
        )
        for start in range(0, end_offsets[-1], batch_size):
            yield result.take(
                np.searchsorted(
                    end_offsets,
                    np.arange(start, min(start + batch_size, end_offsets[-1])),
                    "right",
                )
            )

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.groupBy("host").applyInArrow(extract_texts, schema)


def _extract_large_hosts(
    pages: DataFrame, repeat_tokens: int, shard_bytes: int
) -> DataFrame:
    """Return `page_id, url, text` for hosts with multiple `shards`.

    IDs and URLs are shuffled with their page. For heavily duplicated pages they are joined back afterwards instead.
    """
    hot_pages = BoundedLookup.of(
        pages.groupBy("page_hash").count().filter(F.col("count") > _ROWS_PER_PAGE)
    )
    id_columns = ["page_id", "url"]
    is_hot = F.col("count").isNotNull()
    flagged_df = hot_pages.applied_to(pages, ["page_hash"], id_columns, "left")
    key_exprs = [
        *(F.when(~is_hot, F.col(name)) for name in id_columns),
        F.when(is_hot, F.col("digest")),
    ]
    parsed_df = flagged_df.select(
        "host", "shards", map_texts("html", _parse, "binary"), *key_exprs
    )
    texts_df = _extract_sharded_hosts(
        parsed_df.toDF("host", "shards", "page", *id_columns, "digest"),
        repeat_tokens,
        shard_bytes,
    )
    regular_texts_df = texts_df.filter(F.col("digest").isNull()).select(
        *id_columns, "text"
    )
    if not hot_pages.count:
        return regular_texts_df
    hot_rows_df = materialize(
        flagged_df.filter(is_hot).select(*id_columns, "host", "digest")
    )
    hot_texts_df = texts_df.filter(F.col("digest").isNotNull()).drop(*id_columns)
    return regular_texts_df.union(
        lookup_join(
            hot_rows_df, hot_texts_df, ["host", "digest"], id_columns, "left"
        ).select(*id_columns, "text")
    )


def _extract_sharded_hosts(
    pages: DataFrame, repeat_tokens: int, shard_bytes: int
) -> DataFrame:
    """Return `host, page_id, url, digest, text` for the parsed pages of hosts with multiple `shards`.

    Rows with a `digest` are deduplicated. All other rows are preserved.
    """

    def dictionary_encode_pages(shard_table: pa.Table) -> pa.DictionaryArray:
        return shard_table["pages"][0].values.field("page").dictionary_encode()

    def load_shard(shard_table: pa.Table) -> _Shard:
        parsed_pages = dictionary_encode_pages(shard_table).dictionary.to_pylist()
        streams = _streams(parsed_pages)
        return _Shard(zip(streams, _blocks(parsed_pages, streams)))

    def hash_windows(
        shard_table: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _hash_token_windows(
            split_words(
                pa.array(
                    _streams(
                        dictionary_encode_pages(shard_table).dictionary.to_pylist()
                    )
                )
            ),
            repeat_tokens,
        )

    def prepend_key_columns(
        table: pa.Table, shard_table: pa.Table, *keys: str
    ) -> pa.Table:
        for key in reversed(keys):
            table = table.add_column(0, key, pa.repeat(shard_table[key][0], len(table)))
        return table

    def encode_keys(keys: np.ndarray, max_key: int, shard_table: pa.Table) -> pa.Table:
        return prepend_key_columns(
            encode_key_buckets(keys, max_key, shard_table["shards"][0].as_py()),
            shard_table,
            "host",
            "shard",
        )

    def get_anchor_modulus(shard_table: pa.Table) -> int:
        """Return the size of the anchor key space: two values per host byte. Rare collisions only cost extra hashes."""
        return 2 * shard_bytes * shard_table["shards"][0].as_py()

    def encode_anchors(shard_table: pa.Table) -> pa.Table:
        _, _, anchors = hash_windows(shard_table)
        return encode_keys(
            anchors % get_anchor_modulus(shard_table),
            get_anchor_modulus(shard_table),
            shard_table,
        )

    def encode_candidate_hashes(shard_table: pa.Table, matches: pa.Table) -> pa.Table:
        _, hashes, anchors = hash_windows(shard_table)
        return encode_keys(
            hashes[shared_key_mask(anchors % get_anchor_modulus(shard_table), matches)],
            2**64 - 1,
            shard_table,
        )

    def compute_slot_stats(shard_table: pa.Table, matches: pa.Table) -> pa.Table:
        shard = load_shard(shard_table)
        starts, hashes, anchors = _hash_token_windows(shard.tokens, repeat_tokens)
        is_candidate = shared_key_mask(
            anchors % get_anchor_modulus(shard_table),
            matches.filter(matches["of_anchors"]),
        )
        shared_starts = starts[is_candidate][
            shared_key_mask(
                hashes[is_candidate], matches.filter(pc.invert(matches["of_anchors"]))
            )
        ]
        is_local_repeat = find_cross_page_repeats(
            shard.tokens.codes, shard.tokens.owners, repeat_tokens
        )
        return prepend_key_columns(
            shard.slots(
                is_local_repeat
                | _window_coverage_mask(
                    shared_starts, repeat_tokens, len(is_local_repeat)
                )
            ),
            shard_table,
            "host",
            "shard",
        )

    def extract_texts(shard_table: pa.Table, slot_stats: pa.Table) -> pa.Table:
        texts = pa.array(load_shard(shard_table).texts(slot_stats), pa.string()).take(
            dictionary_encode_pages(shard_table).indices
        )
        id_table = pa.Table.from_struct_array(
            shard_table["pages"][0].values
        ).drop_columns("page")
        return prepend_key_columns(
            id_table.append_column("text", texts), shard_table, "host"
        )

    # Identical pages hash to the same shard, so a window found in two shards comes from two distinct pages. Sorting
    # keeps the block order consistent across the four passes over a shard.
    pages_by_shard = pages.withColumn(
        "shard", F.pmod(F.xxhash64("page"), "shards")
    ).groupBy("host", "shard")
    page_struct = F.struct("page", "page_id", "url", "digest")
    keep_duplicates = F.col("digest").isNull()
    sorted_pages = F.sort_array(
        F.concat(
            F.collect_list(F.when(keep_duplicates, page_struct)),
            F.collect_set(F.when(~keep_duplicates, page_struct)),
        )
    )
    shards = pages_by_shard.agg(
        F.max("shards").alias("shards"), sorted_pages.alias("pages")
    ).groupBy("host", "shard")

    anchor_matches_df = match_keys(
        shards.applyInArrow(encode_anchors, ENCODED_KEYS_SCHEMA)
    )
    hash_matches_df = match_keys(
        shards.cogroup(anchor_matches_df.groupBy("host", "shard")).applyInArrow(
            encode_candidate_hashes, ENCODED_KEYS_SCHEMA
        )
    )
    matches_df = anchor_matches_df.withColumn("of_anchors", F.lit(True)).union(
        hash_matches_df.withColumn("of_anchors", F.lit(False))
    )
    sum_columns_ddl = ", ".join(f"{name} long" for name in _SLOT_SUM_COLUMNS)
    schema = f"host string, shard long, slot long, is_covered array<boolean>, {sum_columns_ddl}"
    slot_stats_df = shards.cogroup(matches_df.groupBy("host", "shard")).applyInArrow(
        compute_slot_stats, schema
    )
    host_totals_df = slot_stats_df.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("host", "slot"))
            for name in _SLOT_SUM_COLUMNS
        }
    )
    shards_with_totals = shards.cogroup(host_totals_df.groupBy("host", "shard"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return shards_with_totals.applyInArrow(
        extract_texts,
        f"host string, page_id {id_type}, url string, digest binary, text string",
    )


def _parse(pages: pa.Array) -> pa.Array:
    """Parse each page and serialize its blocks and token stream in compressed form.

    A hash of the HTML distinguishes pages that differ only in markup that the parser discards.
    """
    parser = PageParser()
    compress = zstandard.ZstdCompressor().compress
    encoded_pages = pages.dictionary_encode()

    def parse_page(html: str) -> bytes:
        stream, blocks = parser.read(html)
        container_ids: dict[Container, int] = {}
        fields = [
            (
                block.first_token,
                block.tokens,
                block.slot,
                block.zone,
                block.is_link,
                block.is_title,
            )
            + (
                container_ids.setdefault(block.container, len(container_ids)),
                min(block.container.end, 2**32 - 1),
            )
            for block in blocks
        ]
        # Most bytes of these integers are zero. Transposing makes them contiguous, which compresses better.
        compressed_blocks = compress(np.array(fields, "<u4").view(np.uint8).T.tobytes())
        header = struct.pack(
            _PAGE_HEADER_FORMAT,
            xxhash.xxh3_64_intdigest(html.encode()),
            len(compressed_blocks),
        )
        return header + compressed_blocks + compress(stream.encode())

    return pa.array(
        map(parse_page, encoded_pages.dictionary.to_pylist()), pa.binary()
    ).take(encoded_pages.indices)


def _streams(parsed_pages: list[bytes]) -> list[str]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        decompress(page[_blocks_end_offset(page) :]).decode() for page in parsed_pages
    ]


def _blocks(parsed_pages: list[bytes], streams: list[str]) -> Iterator[list[Block]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for page, stream in zip(parsed_pages, streams):
        block_bytes = np.frombuffer(
            decompress(
                page[struct.calcsize(_PAGE_HEADER_FORMAT) : _blocks_end_offset(page)]
            ),
            np.uint8,
        )
        fields = np.frombuffer(
            block_bytes.reshape(4 * _BLOCK_FIELDS, -1).T.tobytes(), "<u4"
        ).reshape(-1, _BLOCK_FIELDS)
        tokens = stream.split(" ")
        containers = {}
        blocks = []
        for (
            start,
            size,
            slot,
            zone,
            is_link,
            is_title,
            container_id,
            container_end,
        ) in fields.tolist():
            text = " ".join(tokens[start : start + size])
            container = containers.setdefault(container_id, Container(container_end))
            blocks.append(
                Block(
                    text,
                    start,
                    size,
                    slot,
                    zone,
                    container,
                    bool(is_link),
                    bool(is_title),
                )
            )
        yield blocks


def _blocks_end_offset(page: bytes) -> int:
    return (
        struct.calcsize(_PAGE_HEADER_FORMAT)
        + struct.unpack_from(_PAGE_HEADER_FORMAT, page)[1]
    )


def _hash_token_windows(
    tokens: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, hash and anchor of each window of `window_size` tokens within a page.

    The anchor is the minimum hash of the subwindows of just over half that size. Both the hash and the anchor depend
    only on the window's tokens.
    """
    words = tokens.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
        tokens.codes
    ]
    window_end_pages = tokens.owners[window_size - 1 :]
    starts = np.flatnonzero(tokens.owners[: len(window_end_pages)] == window_end_pages)

    def extend_hashes(hashes: np.ndarray, offset: int) -> np.ndarray:
        return mix_hashes(hashes[:-1] + token_hashes[offset:])

    subwindow_size = window_size // 2 + 1
    subwindow_hashes = reduce(
        extend_hashes, range(1, subwindow_size), mix_hashes(token_hashes)
    )
    hashes = reduce(extend_hashes, range(subwindow_size, window_size), subwindow_hashes)
    anchors = reduce(
        np.minimum,
        (
            subwindow_hashes[offset : offset + len(hashes)]
            for offset in range(window_size - subwindow_size + 1)
        ),
    )
    return starts, hashes[starts], anchors[starts]


def extract_host_texts(pages: list[str], repeat_tokens: int) -> list[str]:
    """Return the main text of each page, given the distinct pages of one host."""
    shard = _Shard(map(PageParser().read, pages))
    return shard.texts(
        shard.slots(
            find_cross_page_repeats(
                shard.tokens.codes, shard.tokens.owners, repeat_tokens
            )
        )
    )


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets sorted by their first `depth` symbols, and a mask of where that prefix changes.

    Prefix doubling stops at that depth, as any longer repeat is a chain of repeats of that length.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.concatenate([ranks[step:], np.zeros(step, np.int64)])[
            : len(ranks)
        ]
        keys = ranks << 32 | next_ranks
        suffixes = np.argsort(keys)
        is_new_prefix = is_run_start(keys[suffixes])
        prefix_length = prefix_length + step
        if prefix_length >= depth:
            return suffixes, is_new_prefix
        ranks[suffixes] = np.cumsum(is_new_prefix)


def find_cross_page_repeats(
    tokens: np.ndarray, pages: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the tokens in any sequence of at least `min_length` tokens that also occurs on another page."""
    if not len(tokens):
        return np.zeros(0, bool)
    # A unique separator after each page prevents repeats from crossing page boundaries.
    page_ends = np.flatnonzero(np.roll(is_run_start(pages), -1)) + 1
    symbols = np.insert(tokens, page_ends, tokens.max() + 1 + np.arange(len(page_ends)))
    suffixes, is_new_prefix = build_suffix_array(symbols, min_length)
    suffix_pages = np.insert(pages, page_ends, -1)[suffixes]
    group_starts = np.flatnonzero(is_new_prefix)
    is_shared = np.minimum.reduceat(suffix_pages, group_starts) != np.maximum.reduceat(
        suffix_pages, group_starts
    )
    repeat_starts = suffixes[is_shared[np.cumsum(is_new_prefix) - 1]]
    return np.delete(
        _window_coverage_mask(repeat_starts, min_length, len(symbols)),
        page_ends + np.arange(len(page_ends)),
    )


def _window_coverage_mask(
    starts: np.ndarray, window_size: int, num_positions: int
) -> np.ndarray:
    """Return a mask of the positions covered by the windows of `window_size` that begin at `starts`."""
    window_ends = np.zeros(num_positions, np.int64)
    window_ends[starts] = starts + window_size
    return np.maximum.accumulate(window_ends) > np.arange(num_positions)


class _Shard:
    """The tokens and blocks of some or all of a host's distinct pages."""

    def __init__(self, pages: Iterable[tuple[str, list[Block]]]) -> None:
        self._streams, self._blocks_by_page = zip(*pages)
        self._blocks = [
            block for page_blocks in self._blocks_by_page for block in page_blocks
        ]
        self._zone = np.array([block.zone for block in self._blocks], np.int64)
        slots = np.array([block.slot for block in self._blocks], np.int64)
        self._slots, self._slot = np.unique(slots, return_inverse=True)
        self._by_slot = np.argsort(self._slot, kind="stable")

    @cached_property
    def tokens(self) -> TokenizedTexts:
        return split_words(pa.array(self._streams, pa.string()))

    def slots(self, is_repeated: np.ndarray) -> pa.Table:
        """Return each slot's per-block repeat coverage flags and `_SLOT_SUM_COLUMNS`, which are additive across shards."""
        blocks = self._blocks
        zones = self._zone
        slot_indices = self._slot
        page_indices = np.repeat(
            np.arange(len(self._streams)), list(map(len, self._blocks_by_page))
        )
        starts = np.searchsorted(self.tokens.owners, page_indices) + np.array(
            [block.first_token for block in blocks], np.int64
        )
        sizes = np.array([block.tokens for block in blocks], np.int64)
        covered_prefix_sums = lengths_to_offsets(is_repeated)
        covered_counts = (
            covered_prefix_sums[starts + sizes] - covered_prefix_sums[starts]
        )
        is_covered = covered_counts >= _BLOCK_COVERAGE_THRESHOLD * sizes
        in_article = zones == ARTICLE
        is_plain_text = (zones != CHROME) & ~np.array(
            [block.is_link for block in blocks], bool
        )
        is_prose = in_article | is_plain_text
        element_to_index: dict[tuple, int] = {}
        element_indices = np.array(
            [
                element_to_index.setdefault(
                    (block.slot, block.container), len(element_to_index)
                )
                for block in blocks
            ],
            np.int64,
        )
        slot_page_keys, slot_page_indices = np.unique(
            slot_indices << 32 | page_indices, return_inverse=True
        )

        def sum_over_page(values: np.ndarray) -> np.ndarray:
            return np.bincount(page_indices, values)[page_indices]

        def sum_page_maxima(values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(slot_page_keys))
            np.maximum.at(maxima, slot_page_indices, values.astype(float))
            return np.bincount(slot_page_keys >> 32, maxima)

        def sum_longest_runs(keep_mask: np.ndarray) -> np.ndarray:
            """Sum each page's largest per-element word count by slot. Each reader comment is a separate element."""
            return sum_page_maxima(
                np.bincount(element_indices, sizes * keep_mask)[element_indices]
            )

        is_original_prose = is_prose & (
            sum_over_page(covered_counts * is_prose)
            < _DUPLICATE_PAGE_THRESHOLD * sum_over_page(sizes * is_prose)
        )
        sums = [
            sum_page_maxima(is_original_prose),
            *(
                np.bincount(slot_indices, counts * is_original_prose)
                for counts in (covered_counts, sizes)
            ),
        ]
        sums += map(
            sum_longest_runs,
            (
                is_plain_text,
                is_plain_text & (in_article | ~is_covered),
                is_plain_text & ~is_covered,
            ),
        )
        coverage_flags = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(slot_indices)).astype(np.int32),
            is_covered[self._by_slot],
        )
        sum_columns = {
            name: values.astype(np.int64)
            for name, values in zip(_SLOT_SUM_COLUMNS, sums)
        }
        return pa.table(
            {"slot": self._slots, "is_covered": coverage_flags, **sum_columns}
        )

    def texts(self, slot_stats: pa.Table) -> list[str]:
        """Return the main text of each page, given the output of `slots` with its sums aggregated over the host."""
        slot_stats = slot_stats.sort_by("slot")
        page_counts, covered_counts, sizes, *runs = (
            slot_stats[name].to_numpy() for name in _SLOT_SUM_COLUMNS
        )
        is_template_slot, is_article_template_slot = (
            (page_counts >= min_pages)
            & (covered_counts / np.maximum(sizes, 1) >= min_coverage)
            for min_pages, min_coverage in (
                _TEMPLATE_SLOT_THRESHOLDS,
                _ARTICLE_TEMPLATE_SLOT_THRESHOLDS,
            )
        )
        is_covered = np.zeros(len(self._blocks), bool)
        is_covered[self._by_slot] = pc.list_flatten(slot_stats["is_covered"]).to_numpy()
        is_template = iter(
            is_covered
            & np.where(
                self._zone == ARTICLE,
                is_article_template_slot[self._slot],
                is_template_slot[self._slot],
            )
        )
        content_blocks = [
            [
                block
                for block in page_blocks
                if not next(is_template) and block.zone != CHROME
            ]
            for page_blocks in self._blocks_by_page
        ]
        run_lengths = dict(
            zip(
                self._slots.tolist(),
                np.choose(
                    is_template_slot.astype(int) + is_article_template_slot, runs
                ).tolist(),
            )
        )
        return [
            " ".join(
                block.text for block in _select_article_blocks(page_blocks, run_lengths)
            )
            for page_blocks in content_blocks
        ]


def _select_article_blocks(
    blocks: list[Block], run_lengths: dict[int, int]
) -> list[Block]:
    """Select the blocks that make up the article from a page's non-boilerplate blocks."""

    def is_likely_article(candidate_blocks: list[Block]) -> bool:
        """Reject teasers: elements marked up as articles that have no title and only a small share of the text."""
        candidate_words, total_words = (
            sum(block.tokens for block in group if not block.is_link)
            for group in (candidate_blocks, blocks)
        )
        return bool(candidate_blocks) and (
            candidate_words >= _TRUSTED_ARTICLE_THRESHOLD * total_words
            or any(block.is_title for block in candidate_blocks)
        )

    if is_likely_article([block for block in blocks if block.zone == ARTICLE]):
        return [
            block
            for block in blocks
            if block.zone == ARTICLE or (block.zone == MAIN and block.is_title)
        ]
    if is_likely_article(
        main_blocks := [block for block in blocks if block.zone >= MAIN]
    ):
        blocks = main_blocks

    prose_indices = [i for i, block in enumerate(blocks) if not block.is_link]
    title_index = next((i for i in prose_indices if blocks[i].is_title), len(blocks))
    body_slot = max(
        (blocks[i].slot for i in prose_indices if i > title_index),
        key=run_lengths.get,
        default=None,
    )
    if not (body_indices := [i for i in prose_indices if blocks[i].slot == body_slot]):
        return [blocks[i] for i in prose_indices]
    article_end = blocks[body_indices[-1]].container.end
    article_indices = [
        i
        for i in range(min(title_index, body_indices[0]), len(blocks))
        if blocks[i].first_token < article_end
    ]
    return [
        blocks[i]
        for i in article_indices
        if body_indices[0] < i < body_indices[-1] or not blocks[i].is_link
    ]
