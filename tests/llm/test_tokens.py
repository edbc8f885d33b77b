"""Tests for BPE encoding and decoding, bit-packed token files, and token counting in flat token files."""

import sys
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import rand
from tokenizers import Tokenizer, pre_tokenizers

from hazeline.llm import bpe, packed_tokens, token_scan
from hazeline.llm.vocabularies import vocabulary_path
from hazeline.llm.word_encoder import WordEncoder
from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words, sha256

WHITESPACE_CHARS = [
    char for char in map(chr, range(sys.maxunicode)) if char.isspace()
] + ["᠎", "﻿"]
FRAGMENTS = st.sampled_from(
    [*"as1'. \n!é́Σİ😀", "<|endoftext|>", "ll", "Word"]
) | st.sampled_from(WHITESPACE_CHARS)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def word_encoder(name: str) -> WordEncoder:
    return WordEncoder(tokenizer(name).to_str(), memory_bytes=5000)


def ids_of(text: str | None, name: str = bpe.TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [bpe.TOKENIZER, packed_tokens.TOKENIZER])
@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_encoding(name, texts):
    ids, offsets = word_encoder(name).encode_texts(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text, name) for text in texts
    ]


def test_word_encoder_rejects_position_dependent_tokenizer():
    prefix_space_tokenizer = Tokenizer.from_file(vocabulary_path(bpe.TOKENIZER))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(prefix_space_tokenizer.to_str())


def test_bpe_round_trips_sample_documents(spark, data_dir, sample):
    sequences = [ids_of(doc["text"]) for doc in sample]
    expected = [
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in zip(sample, sequences)
    ]
    assert_same_rows(bpe.encoded_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice"), (4, "b")], []],
)
def test_bpe_round_trips_edge_cases_across_blocks(spark, configure, rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    vocab_path = vocabulary_path(bpe.TOKENIZER)
    encoded_df = bpe.encode(documents(spark, rows), vocab_path, block_bytes=1)
    decoded_df = bpe.decode(encoded_df.withColumn("piece", encoded_df.ids), vocab_path)
    assert_same_rows(
        decoded_df, [(doc_id, ids_of(text), text or "") for doc_id, text in rows]
    )


def test_encode_handles_randomly_repartitioned_input(spark):
    texts = [" ".join(generate_words(n, 20)) for n in range(200)]
    shuffled_df = documents(spark, texts).repartition(5, rand()).orderBy("text")
    assert_same_rows(
        bpe.encode(shuffled_df, vocabulary_path(bpe.TOKENIZER)),
        enumerate(map(ids_of, texts)),
    )


def test_decode_matches_tokenizers_library_for_arbitrary_ids(spark):
    rng = np.random.default_rng(0)
    sequences = [list(range(50257)), [], [99_999, 64]] + rng.integers(
        90, 256, (500, 9)
    ).tolist()
    encoded_df = create_df(
        spark,
        "id int, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, 64])],
    )
    texts = tokenizer(bpe.TOKENIZER).decode_batch(sequences, skip_special_tokens=False)
    expected = [*enumerate(texts), (-1, ""), (-2, "a")]
    assert_same_rows(bpe.decode(encoded_df, vocabulary_path(bpe.TOKENIZER)), expected)


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_ids_uses_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150).astype(np.uint32)
    packed = packed_tokens.pack_ids(ids, bits)
    assert packed == sum(
        int(value) << bits * index for index, value in enumerate(ids)
    ).to_bytes(24 * bits, "little")
    assert (
        packed_tokens.read_ids(pa.BufferReader(packed), bits, 8 * bits, 3, 70).tolist()
        == ids[67:137].tolist()
    )


def test_packed_files_round_trip_sample_documents(spark, data_dir, sample):
    sequences = [
        np.array([*ids_of(doc["text"], packed_tokens.TOKENIZER), 2], "<u4")
        for doc in sample
    ]
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(sample, offsets, sequences)
    ]
    assert_same_rows(packed_tokens.packed_documents(spark, data_dir), expected)


def test_shards_store_edge_cases_in_order_and_support_random_access(spark, tmp_path):
    rows = [(None, "first"), *enumerate(EDGE_CASE_TEXTS), (8, "twice"), (8, "twice")]
    rows += [(n, " ".join(generate_words(n, n))) for n in range(9, 60)]
    output_dir = str(tmp_path / "packed ids")
    end_id = 70_000
    vocab_path = vocabulary_path(packed_tokens.TOKENIZER)
    packed_tokens.write_packed(
        documents(spark, rows[::-1]), output_dir, vocab_path, end_id
    )
    sequences = [[*ids_of(text, packed_tokens.TOKENIZER), end_id] for _, text in rows]

    shards = [
        packed_tokens.unpack_ids(file.read_bytes(), 17)
        for file in sorted(Path(output_dir, "tokens").iterdir())
    ]
    assert len(shards) > 1 and [
        value for shard in shards for value in np.trim_zeros(shard, "b")
    ] == sum(sequences, [])
    subset_df = packed_tokens.read_packed(
        packed_tokens.read_index(spark, output_dir).filter("doc_id % 4 = 0"), output_dir
    )
    assert_same_rows(
        subset_df.select("doc_id", "ids"),
        [(n, ids) for (n, _), ids in zip(rows, sequences) if n in range(0, 60, 4)],
    )
    with pytest.raises(FileExistsError):
        packed_tokens.write_packed(documents(spark, []), output_dir, vocab_path, end_id)


def test_empty_input_writes_empty_index(spark, tmp_path):
    packed_tokens.write_packed(
        documents(spark, []), str(tmp_path), vocabulary_path(packed_tokens.TOKENIZER), 2
    )
    assert (
        packed_tokens.read_packed(
            packed_tokens.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("id_type", "block_ids"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10**6)]
)
def test_scan_handles_documents_spanning_blocks(spark, tmp_path, id_type, block_ids):
    # Consecutive ids of 256 contain the separator's byte pattern, misaligned by one byte.
    separator_id, filler_id = 1, 256
    lengths_by_file = {
        "closed file": [3, 0, 0, 200, 6, 1, 0],
        "open": [0, 13, 50],
        "no separator": [30],
        "empty": [0],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        np.array(
            sum(([filler_id] * length + [separator_id] for length in lengths), [])[:-1],
            id_type,
        ).tofile(tmp_path / name)
        doc_spans = [
            (n, sum(lengths[:n]) + n, length, n < len(lengths) - 1)
            for n, length in enumerate(lengths)
        ]
        expected += [row for row in doc_spans if row[2] or row[3]]
    files_df = token_scan.list_token_files(spark, str(tmp_path))
    input_df = files_df.union(files_df).union(
        create_df(spark, "path string, length bigint", [(None, 8)])
    )
    scanned_df = token_scan.scan_documents(input_df, separator_id, id_type, block_ids)
    assert_same_rows(scanned_df.drop("path"), expected)
    assert sorted(collect_rows(token_scan.count_tokens(scanned_df).drop("path"))) == [
        (1, 30, 30),
        (3, 63, 50),
        (6, 210, 200),
    ]


def test_scan_accepts_empty_directory_and_rejects_truncated_id(spark, tmp_path):
    assert (
        token_scan.scan_documents(
            token_scan.list_token_files(spark, str(tmp_path)), 0
        ).collect()
        == []
    )
    (tmp_path / "cut").write_bytes(bytes(3))
    with pytest.raises(PySparkException, match="2-byte ids"):
        token_scan.scan_documents(token_scan.list_token_files(spark, str(tmp_path)), 0)
