import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_data_dir,
    documents,
    edge_case_rows,
    read_sample_rows,
    sha256,
)
from tickmart.llm import queries
from tickmart.llm.bpe import SPLIT_PATTERN, Tokenizer

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def known():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return make_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_unicode_letter_and_number_classes_match_tiktoken():
    # A byte merges with a preceding 'a' or '1' only within a pre-token, so the ids show each split.
    pairs = [
        prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)
    ] + [b"'s"]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    cases = [f"a{char}\n1{char}\n{char}'s\n" for char in map(chr, code_points)]
    texts = ["".join(cases[start : start + 64]) for start in range(0, len(cases), 64)]
    ids = Tokenizer(ranks)._encode_texts(pa.array(texts)).to_pylist()
    assert ids == make_encoding(ranks).encode_ordinary_batch(texts)


def test_equal_rank_merge_order_matches_tiktoken_for_random_vocabularies():
    rng = random.Random(2)
    for _ in range(60):
        tokens = (bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25))
        ranks = BYTE_RANKS | {
            token: rank for rank, token in enumerate(dict.fromkeys(tokens), 256)
        }
        texts = [
            "".join(rng.choices("ab", [9, n % 9], k=n)) for n in [*range(60), 1500]
        ]
        ids = Tokenizer(ranks)._encode_texts(pa.array(texts)).to_pylist()
        assert ids == list(map(make_encoding(ranks).encode_ordinary, texts))


def test_round_trip_overwrites_output_columns_and_preserves_others(spark):
    result_df = Tokenizer(BYTE_RANKS).round_trip(
        documents(spark, [(1, "hi"), (1, "hi"), (None, None)])
    )
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    expected = [(1, [104, 105], b"hi", "own")] * 2 + [(None, [], b"", "own")]
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "decoded", "ids"), expected
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, known, sample_dir, tmp_path
):
    rng = random.Random(1)
    alphabets = ["ab", "eth", " \n\t", "'sldtr e", "é한😀1 \u0085 \x1f", "=-*"]
    texts = [
        "".join(rng.choices(a, k=k))
        for a in alphabets
        for k in (2, 33, 1024, 1025, 5000)
    ]
    texts += [" a".join(map(chr, range(0x800))), "<|endoftext|>"]
    rows = read_sample_rows(sample_dir) + edge_case_rows() + list(enumerate(texts))
    expected = []
    for doc_id, text in rows:
        ids = known.encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    assert_same_rows(
        queries.tokenize_documents(spark, write_data_dir(tmp_path, rows)), expected
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    tokenizer = Tokenizer(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    texts_df = spark.createDataFrame(
        [("abc",), ("aaa",), ("xyz",), ("xyzx",)], "text string"
    )
    ids = [row[0] for row in texts_df.select(tokenizer.encode(F.col("text"))).collect()]
    assert ids == [[97, 256], [258, 97], [259], [120, 121, 122, 120]]


def test_decode_returns_null_for_invalid_ids(spark):
    rows = [([104, 105],), ([],), (None,), ([256],), ([-1],), ([104, None],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = [
        row[0]
        for row in ids_df.select(Tokenizer(BYTE_RANKS).decode(F.col("ids"))).collect()
    ]
    assert decoded == [b"hi", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_empty_table(spark, tmp_path):
    assert (
        queries.tokenize_documents(spark, write_data_dir(tmp_path, [])).collect() == []
    )
