"""Tests for byte-pair encoding, using the ``tokenizers`` package as the reference."""

from __future__ import annotations

import json
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerframe.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_by_key

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000'sa1!ΣİÅ\u0301日😀",
    "  ",
    "the",
    "'LL",
    "aaaa",
    "</w>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    " Größe",
    "Ñÿ",
    "×",
    ".",
    ",",
    "?",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


@cache
def pair(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return bpe.BpeTokenizer.from_file(name), reference


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=2, max_size=6))
def test_encode_and_decode_match_reference(name, texts):
    tokenizer, reference = pair(name)
    expected = [
        reference.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]

    ids = tokenizer.encode(pa.array(texts).slice(1))

    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in expected
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(name):
    tokenizer, reference = pair(name)
    ids = pa.array([[40, None, 999_999, -5, 172, 41], None, []], pa.list_(pa.int32()))

    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode([40, 172, 41]),
        "",
        "",
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer, rng = pair(BYTES)[0], random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 100_000)),
        "".join(generate_words(rng, 5000)),
        "a" * 9999,
    ]
    docs = documents(spark, enumerate(texts), "token_ids", "decoded")

    decoded = bpe.decode_tokens(bpe.encode_texts(docs, tokenizer), tokenizer)

    assert collect_by_key(decoded, "doc_id", "decoded") == {
        n: text or "" for n, text in enumerate(texts)
    }


def test_packed_ids_are_little_endian_and_duplicate_rows_are_preserved(spark):
    tokenizer, reference = pair(WORDS)
    docs = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], "token_bytes", "decoded"
    )

    rows = bpe.encode_and_decode(docs, tokenizer).collect()

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = reference.encode(row.text or "").ids
        assert np.frombuffer(row.token_bytes, "<u4").tolist() == ids
        assert row.decoded == reference.decode(ids, False)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    encoded = bpe.encode_and_decode(documents(spark, rows), pair(WORDS)[0])

    assert [(row.token_bytes, row.decoded) for row in encoded.collect()] == [
        (b"", "")
    ] * len(rows)


def test_unsupported_tokenizer_definitions_are_rejected():
    definition = json.loads(pair(WORDS)[1].to_str())
    model = definition["model"]

    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeTokenizer(definition | {"model": model | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="must come after"):
        bpe.BpeTokenizer(
            definition | {"model": model | {"merges": model["merges"][::-1]}}
        )
