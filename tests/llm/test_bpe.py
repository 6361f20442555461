"""Test the BPE tokenizer for parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from playstar.llm import bpe, queries
from playstar.llm.perfect_hash import PerfectHash
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents


def tiktoken_encoder(name: str = "byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert set(perfect_hash.slots(keys + 1)) <= set(range(size))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(name):
    rng = random.Random(1)
    fragments = [
        *"aaeth  \n\t\r'1.é日🎵\x00\x1c\x85\u00a0\u0301٣",
        "'ll",
        "'S",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["a" * 20_001, " " * 5_000, "=-" * 5_000]
    tokenizer = bpe.load_tokenizer(name)
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(tiktoken_encoder(name), texts))
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_assigned_code_points():
    """Skip unassigned code points: the regex engines can differ on recent Unicode additions."""
    characters = [
        c for c in map(chr, range(0x34000)) if category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "'s".join(characters[i : i + 64]) + "'s" for i in range(0, len(characters), 64)
    ]
    actual = bpe.load_tokenizer().encode(pa.array(texts)).to_pylist()
    expected = map(tiktoken_encoder(), texts)
    assert [
        text[0] for text, ids, ref_ids in zip(texts, actual, expected) if ids != ref_ids
    ] == []


def test_round_trips_edge_case_rows(spark):
    tokenizer = bpe.load_tokenizer()
    encode = tiktoken_encoder()
    docs_df, extra_cols = made_up.with_clashing_columns(
        documents(spark, made_up.edge_case_rows()), "token_ids"
    )
    result = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).toArrow()
    expected = [
        (i, encode(text or ""), (text or "").encode())
        for i, text in made_up.edge_case_rows()
    ]
    assert_rows_equal(result.select(["doc_id", "token_ids", "decoded"]), expected)
    made_up.assert_columns_unchanged(result, extra_cols)
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    token_ids = pa.array(
        [[64], [], None, [64, None], [-1], [50_256]], pa.list_(pa.int32())
    )
    decoded_df = bpe.decode(
        spark.createDataFrame(pa.table({"token_ids": token_ids})), bpe.load_tokenizer()
    )
    assert collect_rows(decoded_df.select("decoded")) == [
        (b"a",),
        (b"",),
        *[(None,)] * 4,
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, data_dirs):
    encode, expected = tiktoken_encoder(), []
    for doc in records_of(data_dirs["sf0.001"], "documents"):
        token_ids = encode(doc.text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, token_ids)), doc.text)
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, data_dirs["sf0.001"]), expected)
