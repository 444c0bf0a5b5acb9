"""Test byte-level BPE against an independent tokenizer and check the encode/decode round trip."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from lotbook.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    sort_rows,
    with_edge_case_ids,
)

# The standard pre-tokenization regex for byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def independent():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts():
    rng = random.Random(1)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0  　᠎àĀ。😀'7", "'s", "'ll", "the", "  "]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [
        *fuzzed_texts,
        random_text(rng, 60_000),
        "a" * 5000,
        "<|endoftext|> it's",
        *EDGE_CASE_TEXTS,
    ]


def test_ids_and_digests_match_reference_tokenizer(spark, vocabulary, independent):
    rows = with_edge_case_ids(make_edge_case_texts())
    expected = []
    for doc_id, text in rows:
        ids = independent.encode_ordinary(text or "")
        id_bytes, text_bytes = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        digests = [hashlib.sha256(data).hexdigest() for data in (id_bytes, text_bytes)]
        expected.append((doc_id, len(ids), *digests, ids))
    actual = queries.tokens_with_digests(table(spark, rows), vocabulary).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_offsets_match_full_text_encoding(spark, vocabulary):
    texts = make_edge_case_texts()[1200:]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in bpe.encode(make_documents(spark, texts), vocabulary).collect():
        assert (
            list(zip(row.starts, row.ends))
            == tokenizer.encode(texts[row.doc_id] or "").offsets
        )


def test_decode_restores_multi_token_character_and_replaces_truncated_one(
    spark, vocabulary
):
    encoded_df = bpe.encode(make_documents(spark, ["a😀"]), vocabulary)
    truncated_ids = expr("slice(ids, 1, size(ids) - 1)")
    decoded_cols = [
        bpe.decode_text(ids, vocabulary) for ids in (col("ids"), truncated_ids)
    ]
    row = encoded_df.select("starts", "ends", *decoded_cols).first()
    assert tuple(row) == ([0, 1, 1], [1, 2, 2], "a😀", "a\N{REPLACEMENT CHARACTER}")


def test_null_ids_decode_to_empty_string_and_unknown_ids_raise(spark, vocabulary):
    decoded_col = bpe.decode_text(col("ids"), vocabulary)
    df = spark.createDataFrame([(None,), ([],), ([64],)], "ids array<int>").coalesce(1)
    assert [text for (text,) in df.select(decoded_col).collect()] == ["", "", "a"]
    with pytest.raises(PythonException):
        spark.sql("SELECT array(9999999) AS ids").select(decoded_col).collect()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        queries.tokens_with_digests(make_documents(spark, []), vocabulary).collect()
        == []
    )
