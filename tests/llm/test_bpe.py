"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.bpe import (
    WORD_VOCABULARY,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows

TRICKY = [
    "It's  THEY'LL we'd 'twas ''s 12,345.6",
    "a<|endoftext|>b <|startoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301x 한국어 \u1112\u1161\u11ab",
    "no\u00a0break\u0085next\u2028line\x1cfield\u200bzero",
    "aaaaaaa !!!!!!!!!!! ........ hahahahaha",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )


def assert_same_token_ids(vocabulary, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRICKY, prose(random.Random(12), 2000)]),
        (None, "no id"),
        (3, "x"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes(),
                library.decode(ids, skip_special_tokens=False),
            )
        )
    encoded_df = encode_documents(
        with_conflicting_columns(table(spark, "doc_id long, text string", rows)),
        vocabulary,
        True,
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode_documents(encoded_df, vocabulary), [(row[0], row[3]) for row in expected]
    )


def test_encodes_every_character_in_vectorized_split_range(vocabulary, library):
    assert_same_token_ids(
        vocabulary,
        library,
        [f"{c} a{c}b 1{c}{c}'s !{c}" for c in map(chr, range(0x320))],
    )


@pytest.mark.parametrize(
    "letters",
    [
        string.ascii_lowercase,
        "aaaaaaaaaaah",
        "oooooooooooooooooolm",
        "!!!!!?.",
        "東京é",
    ],
)
def test_very_long_words(vocabulary, library, letters):
    words = [
        "".join(random.Random(size).choices(letters, k=size)) for size in (99, 50_000)
    ]
    assert_same_token_ids(vocabulary, library, words)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aabet'sS !1\n") | st.characters(codec="utf-8"), max_size=40
        ),
        max_size=4,
    )
)
def test_random_texts(vocabulary, library, texts):
    assert_same_token_ids(vocabulary, library, texts)


def test_handles_null_and_unknown_token_ids_and_empty_input(spark, vocabulary):
    rows = [(1, None), (2, np.array([320, 2**32 - 1, 321], "<u4").tobytes())]
    decoded_df = decode_documents(
        table(spark, "doc_id long, token_ids binary", rows), vocabulary
    )
    assert_same_rows(decoded_df, [(1, ""), (2, "a</w> b</w>")])
    assert (
        collect_rows(
            encode_documents(table(spark, "doc_id long, text string", []), vocabulary)
        )
        == []
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
