"""Tests for context-triggered piecewise hashing (CTPH)."""

import random
import string

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import evaluate, collect_rows


def window_hash(code_points):
    if len(code_points) == 1:
        return code_points[0] * 0x9E3779B1 % 2**32
    middle = len(code_points) // 2
    left, right = (
        h ^ h >> 15
        for h in (window_hash(code_points[:middle]), window_hash(code_points[middle:]))
    )
    return (
        (3 * left + right)
        * {2: 0x85EBCA77, 4: 0xC2B2AE3D, 8: 0x27D4EB2F}[len(code_points)]
        % 2**32
    )


def reference_signature(text, block_size):
    code_points = [0] * 7 + list(map(ord, text))
    signature = ""
    chunk_hash = 0
    seen = set()
    for pos in range(len(text)):
        rolling_hash = window_hash(code_points[pos : pos + 8])
        chunk_hash += rolling_hash**2
        if pos == len(text) - 1 or rolling_hash < 2**32 // block_size:
            if chunk_hash not in seen:
                signature += f"{string.ascii_letters}{string.digits}+/"[
                    chunk_hash * 0x9E3779B1 % 2**32 >> 26
                ]
            seen.add(chunk_hash)
            chunk_hash = 0
    return signature


def test_signatures_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS[:6],
        "ab" * 900,
        *(prose(rng, num_words) for num_words in (3, 40, 41, 700)),
    ]
    for text, actual in zip(texts, evaluate(spark, fingerprint, texts)):
        block_size, fine, coarse, _ = actual.split(":")
        assert [fine, coarse] == [
            reference_signature(text or "", size)
            for size in (int(block_size), 2 * int(block_size))
        ]


def test_similarity_decreases_with_larger_edits(spark):
    rng = random.Random(3)
    text = prose(rng, 900)
    other_text = prose(rng, 900)
    long_text = prose(rng, 300_000)
    pairs = {
        "same": (text, text),
        "word": (text, f"{text[:1000]} inserted {text[1000:]}"),
        "half": (text, text[: len(text) // 2] + other_text[: len(text) // 2]),
        "doubled": (text, text + other_text),
        "halved": (text + other_text, text),
        "other": (text, other_text),
        "far longer": (text, long_text),
        "last letter": (long_text, long_text + "x"),
        "empty": (None, ""),
        "tiny": ("a", "b"),
    }
    pairs_df = table(
        spark,
        "name string, a string, b string",
        [(name, *pair) for name, pair in pairs.items()],
    )
    scores = dict(
        collect_rows(
            pairs_df.select(
                "name", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
            )
        )
    )
    assert scores["same"] == scores["empty"] == 1
    assert 1 > scores["word"] > 0.9 and scores["last letter"] > 0.9
    assert (
        0.3 < scores["half"] < 0.7 and 0.3 < scores["doubled"] == scores["halved"] < 0.7
    )
    assert scores["other"] < 0.2 and scores["tiny"] < 0.2 and scores["far longer"] == 0


def find_trigger_word(block_size):
    """Find a synthetic word that triggers a chunk boundary at this block size but not at any larger one."""
    words = (f"w{i:07d}" for i in range(10**7))
    return next(
        word
        for word in words
        if 2**31 // block_size
        <= window_hash(list(map(ord, word)))
        < 2**32 // block_size
    )


@pytest.mark.parametrize("line", ["{word} ", "{word} or {word}\n", "{number} {word}\n"])
def test_repetitive_prefix_does_not_dominate_similarity(spark, line):
    rng = random.Random(4)
    word = find_trigger_word(384)
    prefix = "".join(line.format(word=word, number=i) for i in range(150))
    body = prose(rng, 3000)
    other_body = prose(rng, 3000)
    pairs = [
        ("other body", prefix + body, prefix + other_body),
        ("same body", prefix + body, body),
    ]
    pairs_df = table(spark, "name string, a string, b string", pairs)
    scores = dict(
        collect_rows(
            pairs_df.select(
                "name", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
            )
        )
    )
    assert scores["other body"] < 0.2 and scores["same body"] > 0.8, scores


def test_signature_grows_when_no_block_size_fits(spark):
    word = find_trigger_word(6144)
    text = "".join(f"{i} {word}\n" for i in range(200))
    block_size, fine, _, _ = evaluate(spark, fingerprint, [text])[0].split(":")
    assert len(fine) > 200 and fine == reference_signature(text, int(block_size))


def test_treats_invalid_utf8_as_replacement_characters(spark):
    invalid_utf8 = F.unhex(F.lit("61ff62")).cast("string")
    assert evaluate(
        spark, lambda text: fingerprint(text) == fingerprint(invalid_utf8), ["a\ufffdb"]
    ) == [True]


def test_handles_null_fingerprints_and_empty_input(spark):
    assert evaluate(
        spark, lambda value: fingerprint_similarity(value, F.lit("3:a:a:0")), [None]
    ) == [None]
    assert (
        collect_rows(table(spark, "text string", []).select(fingerprint("text"))) == []
    )
