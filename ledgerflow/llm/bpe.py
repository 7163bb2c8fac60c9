"""Byte-pair encoding (BPE) with batched merge rounds, and the corresponding decoding.

Each task takes a slice of texts and encodes every distinct word once. The symbols of all those words are stored in one
flat array. In every round, each word merges its lowest-ranked pair, with ranks looked up by binary search over the
vocabulary's sorted pair keys. Fully merged words are removed from the array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from ledgerflow.llm.arrays import (
    join_texts,
    lengths_to_offsets,
    is_run_start,
    position_in_run,
    split_words,
    iter_text_slices,
    sanitize_text,
)

WORD_VOCABULARY = "word_bpe_49k.json"

_SLICE_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.int32).max
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """A lowercasing, byte-level BPE vocabulary with end-of-word suffixes.

    `pair_ranks[i]` is the merge rank of the pair `pair_keys[i]`.
    """

    tokens: pa.Array
    special_ids: dict[str, int]
    word_pattern: str
    inner_byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    longest_token: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a `tokenizers` JSON file, by default `WORD_VOCABULARY` in `$TOKENIZER_DIR`.

        The lookup tables are serialized with the tasks, so executors do not need a copy of the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        end_of_word_suffix = model.get("end_of_word_suffix")
        if (config["normalizer"] or {}).get(
            "normalizers"
        ) != _NORMALIZERS or not end_of_word_suffix:
            raise ValueError(f"{path} is not a lower-casing BPE with word ends.")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        left, right, merged = np.array(
            [
                (token_to_id[a], token_to_id[b], token_to_id[a + b])
                for a, b in model["merges"]
            ],
            np.int32,
        ).T
        if (np.diff(merged) <= 0).any() or (merged <= np.maximum(left, right)).any():
            raise ValueError(
                f"The merges of {path} do not each make a new token from earlier ones."
            )
        keys = _pair_key(left, right)
        ranks = np.argsort(keys).astype(np.int32)
        return cls(
            tokens=pa.array(sorted(token_to_id, key=token_to_id.get)),
            special_ids=special_ids,
            word_pattern=config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
                "Regex"
            ],
            inner_byte_ids=np.array(
                [token_to_id[char] for char in _bytes_to_unicode()], np.int32
            ),
            final_byte_ids=np.array(
                [
                    token_to_id[char + end_of_word_suffix]
                    for char in _bytes_to_unicode()
                ],
                np.int32,
            ),
            pair_keys=keys[ranks],
            pair_ranks=ranks,
            merged_ids=merged,
            longest_token=max(map(len, token_to_id)),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text.

        No tokenization rule crosses whitespace, so whitespace-separated chunks are encoded independently.
        """
        chunks = split_words(texts)
        words, chunk_indices = self._split_chunks(chunks.distinct)
        encoded_words = words.dictionary_encode()
        ids_by_chunk = _gather(
            self._merge(encoded_words.dictionary),
            encoded_words.indices,
            chunk_indices,
            len(chunks.distinct),
        )
        return _gather(ids_by_chunk, chunks.codes, chunks.owners, len(texts))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs into space-separated tokens, skipping out-of-vocabulary IDs."""
        flat_ids = token_ids.flatten().to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        if not (in_vocabulary := flat_ids < len(self.tokens)).all():
            flat_ids = flat_ids[in_vocabulary]
            offsets = lengths_to_offsets(in_vocabulary)[offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids)), " "
        )

    def _split_chunks(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized words and special tokens of the chunks in order, with the chunk index of each.

        Characters below the combining marks behave the same in all Unicode versions, so chunks limited to them are
        split in bulk. Other chunks go through `tokenizers`, as matching its output requires its own Unicode tables.
        """
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "\n"
        )
        use_fast_path = ~pc.match_substring_regex(
            chunks, rf"[^\x00-\x{{2FF}}]|{special_pattern}"
        ).to_numpy(zero_copy_only=False)
        matches = regex.findall(
            f"\n|{self.word_pattern}",
            join_texts(chunks.filter(use_fast_path), "\n").lower(),
        )
        matches = pa.array(matches, pa.string())
        is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        fast_chunk_indices = np.flatnonzero(use_fast_path)[
            np.cumsum(is_separator)[~is_separator]
        ]

        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        )
        special_splitter = regex.compile(f"({special_pattern})")
        words, chunk_indices = [], []
        for chunk_index, chunk in zip(
            np.flatnonzero(~use_fast_path), chunks.filter(~use_fast_path).to_pylist()
        ):
            for part in special_splitter.split(chunk):
                if part in self.special_ids:
                    words.append(part)
                else:
                    words += [
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    ]
            chunk_indices += [chunk_index] * (len(words) - len(chunk_indices))
        chunk_indices = np.concatenate(
            [fast_chunk_indices, np.array(chunk_indices, np.int64)]
        )
        order = np.argsort(chunk_indices, kind="stable")
        return (
            pa.concat_arrays(
                [matches.filter(~is_separator), pa.array(words, pa.string())]
            ).take(order),
            chunk_indices[order],
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return the token IDs of each word."""
        symbols, word_indices = self._first_symbols(words)
        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_indices = [word_indices[:0]]
        while len(symbols):
            has_merge = np.zeros(len(words), bool)
            merge_positions = self._due(ranks, word_indices)
            has_merge[word_indices[merge_positions]] = True
            is_active = has_merge[word_indices]
            finished_symbols.append(symbols[~is_active])
            finished_word_indices.append(word_indices[~is_active])

            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            ranks[merge_positions] = ranks[np.maximum(merge_positions - 1, 0)] = -1
            is_active[merge_positions + 1] = False
            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            word_indices = word_indices[active_positions]
            ranks = ranks[active_positions]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, word_indices, stale_positions)
        word_indices = np.concatenate(finished_word_indices)
        token_ids = np.concatenate(finished_symbols)[
            np.argsort(word_indices, kind="stable")
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
            token_ids,
        )

    def _due(self, ranks: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Return the start positions of the pairs to merge in this round: the lowest-ranked pairs in each word.

        No merge spans more than the longest token. In a very long word, the lowest-ranked pair within that distance
        can therefore merge before lower-ranked pairs beyond it, so the number of rounds barely grows with word length.
        """
        is_segment_start = is_run_start(word_indices)
        is_segment_start[:: self.longest_token] = True
        segment_starts = np.flatnonzero(is_segment_start)
        segment_min = np.minimum.reduceat(ranks, segment_starts)
        continues_word = ~is_run_start(word_indices[segment_starts])
        previous_min = np.where(continues_word, np.roll(segment_min, 1), segment_min)
        next_min = np.where(
            np.roll(continues_word, -1), np.roll(segment_min, -1), segment_min
        )
        min_ranks = np.minimum(
            np.minimum(segment_min, _NO_MERGE - 1), np.minimum(previous_min, next_min)
        )
        candidates = np.flatnonzero(
            ranks == np.repeat(min_ranks, np.diff(segment_starts, append=len(ranks)))
        )
        # Pairs overlap in a run such as "aaa", so merge every other pair, counting from the start of the run.
        run_offsets = position_in_run(np.diff(candidates, prepend=-2) != 1)
        return candidates[
            (run_offsets % 2 == 0)
            & (ranks[candidates - run_offsets - 1] != ranks[candidates])
        ]

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte, or one per special token) and the word index of each."""
        word_bytes = np.frombuffer(join_texts(words, "").encode(), np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = self.inner_byte_ids[word_bytes]
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbols[offsets[1:] - 1] = self.final_byte_ids[word_bytes[offsets[1:] - 1]]
        for token, token_id in self.special_ids.items():
            if (word_index := words.index(token).as_py()) >= 0:
                symbols[offsets[word_index] : offsets[word_index + 1]] = -1
                symbols[offsets[word_index]] = token_id
        return symbols[symbols >= 0], word_indices[symbols >= 0]

    def _ranks(
        self, symbols: np.ndarray, word_indices: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at `left` paired with the next symbol in the same word."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = pa.array(_pair_key(symbols[left], symbols[right])).dictionary_encode()
        distinct_keys = keys.dictionary.to_numpy()
        positions = np.minimum(
            np.searchsorted(self.pair_keys, distinct_keys), len(self.pair_keys) - 1
        )
        ranks = np.where(
            self.pair_keys[positions] == distinct_keys,
            self.pair_ranks[positions],
            _NO_MERGE,
        )
        return np.where(
            (right > left) & (word_indices[left] == word_indices[right]),
            ranks[keys.indices.to_numpy()],
            _NO_MERGE,
        )


def encode_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id, n_tokens, token_ids` for each row. Reads only `doc_id` and `text`, and does not shuffle.

    `token_ids` holds the IDs of the whole text as little-endian unsigned 32-bit integers, the format of training
    shards. The IDs match those from `tokenizers` without added special tokens. Null text is treated as empty and yields
    no IDs. Duplicate rows are preserved. `with_decoded` adds the `decoded` column of `decode_documents` in the same
    pass.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids = vocabulary.encode(batch["text"][row_slice])
                columns = {
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "token_ids": _pack_token_ids(token_ids),
                }
                if with_decoded:
                    columns["decoded"] = vocabulary.decode(
                        _unpack_token_ids(columns["token_ids"])
                    )
                yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], **columns})

    schema = f"{_doc_id_ddl(documents_df)}, n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return documents_df.select(
        "doc_id", sanitize_text("text").alias("text")
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id, decoded` for each row of `doc_id, token_ids`, matching `tokenizers`. Null IDs decode to ""."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["token_ids"], _SLICE_BYTES):
                decoded = vocabulary.decode(
                    _unpack_token_ids(batch["token_ids"][row_slice])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    packed_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return packed_df.mapInArrow(
        decode_batches, f"{_doc_id_ddl(encoded_df)}, decoded string"
    )


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _gather(
    lists: pa.Array,
    indices: np.ndarray | pa.Array,
    group_ids: np.ndarray,
    num_groups: int,
) -> pa.Array:
    """Take the lists at `indices` and concatenate them into one list per group. `group_ids` must be sorted."""
    selected = lists.take(indices)
    group_offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(selected.value_lengths().to_numpy())[group_offsets],
        selected.flatten(),
    )


def _pack_token_ids(token_ids: pa.Array) -> pa.Array:
    offsets = (4 * lengths_to_offsets(token_ids.value_lengths().to_numpy())).astype(
        np.int32
    )
    data = token_ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(token_ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    lengths = pc.binary_length(packed).to_numpy()
    if (lengths % 4).any():
        raise ValueError("token_ids must hold whole 32-bit integers.")
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths // 4),
        np.frombuffer(b"".join(packed.to_pylist()), "<u4"),
    )


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte. Visible characters map to themselves, others to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]
