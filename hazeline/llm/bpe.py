"""BPE encoding via a distinct-word table, and decoding via a join of token ids with their vocabulary pieces.

Texts are pre-tokenized into words, which are hash-partitioned so that each distinct word in the corpus lands in one
bucket and is encoded only once. Its token ids are then joined back to every position where it occurs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, decoders

from hazeline.llm.arrays import (
    from_binary,
    from_varints,
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_key,
    iter_row_slices,
    to_binary,
    to_lists,
    to_varints,
)
from hazeline.llm.block_join import BLOCK_BYTES, BlockedCorpus
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.stages import releasing_memory, store, with_memory_release
from hazeline.llm.vocabularies import vocabulary_path
from hazeline.llm.word_encoder import (
    ID_TYPE,
    WordEncoder,
    pretokenize,
    gather_token_ids,
)
from hazeline.llm.words import Words

TOKENIZER = "byte_bpe_50k.json"
# Cap the vocabulary size because it is broadcast. The largest public vocabularies are a quarter of this size.
MAX_PIECES = 1 << 20
# Token ids per row in the decode join. They are batched because per-row overhead far exceeds the cost of a lookup.
IDS_PER_ROW = 8
OUTPUT_BUFFER_BYTES = 128 << 20


def _sort_words_by_bucket(words: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's distinct words by hash bucket, and the sorted bucket ids."""
    data, offsets = from_binary(words)
    buckets = (
        Words(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets), offsets).hashes()
        >> 64 - bits
    ).astype("i4")
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _build_word_requests(block: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    words = pretokenize(block["text"])[0].dictionary
    order, buckets = _sort_words_by_bucket(words, bits)
    data, offsets = from_binary(words.take(order))
    bucket_offsets = find_run_offsets(buckets)
    word_bytes = to_binary(data, offsets[bucket_offsets])
    lengths = to_varints(np.diff(offsets), bucket_offsets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "spellings": word_bytes,
            "lengths": lengths,
        }
    )


def _encode_buckets(
    batches: Iterator[pa.RecordBatch], definition: str, narrow: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode the distinct words one bucket at a time, and join the token ids back to that bucket's requests."""
    encoder = WordEncoder(definition)
    for _, group in groupby(split_batches_by_key(batches, "bucket"), itemgetter(0)):
        requests = pa.concat_batches([batch for _, batch in group])
        lengths, bounds = from_varints(requests["lengths"])
        words = to_binary(
            from_binary(requests["spellings"])[0], lengths_to_offsets(lengths)
        ).dictionary_encode()
        ids, offsets = from_binary(
            encoder.encode_words(words.dictionary).take(words.indices), ID_TYPE
        )
        reply = {
            "ids": to_binary(ids.astype(narrow), offsets[bounds]),
            "lengths": to_varints(np.diff(offsets), bounds),
        }
        yield pa.record_batch(
            {"block": requests["block"], "bucket": requests["bucket"], **reply}
        )


def _assemble_token_ids(
    block: pa.RecordBatch, replies: pa.Table, bits: int, narrow: np.dtype
) -> Iterator[pa.RecordBatch]:
    words, offsets = pretokenize(block["text"])
    order, _ = _sort_words_by_bucket(words.dictionary, bits)
    replies = replies.sort_by("bucket")
    reply_ids = from_binary(replies["ids"], narrow)[0].astype(ID_TYPE)
    word_ids = to_binary(
        reply_ids, lengths_to_offsets(from_varints(replies["lengths"])[0])
    ).take(np.argsort(order))
    for start, end in iter_row_slices(offsets):
        ids, id_offsets = gather_token_ids(
            word_ids, words.indices, offsets[start : end + 1]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"][start:end],
                "ids": to_lists(ids.view(np.int32), id_offsets),
            }
        )


@releasing_memory
def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each input row, returning its doc_id and token `ids`. Null or empty text yields an empty array.

    The ids match those of the `tokenizers` library without added special tokens, truncation or padding.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(WordEncoder(definition).tokenizer.get_vocab().values())
    )
    corpus = BlockedCorpus(docs, block_bytes=block_bytes)
    bits = corpus.bucket_bits
    requests = corpus.requests(
        partial(_build_word_requests, bits=bits),
        "bucket int, spellings binary, lengths binary",
    )
    replies = (
        requests.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            with_memory_release(
                partial(_encode_buckets, definition=definition, narrow=id_dtype)
            ),
            "block binary, bucket int, ids binary, lengths binary",
        )
    )
    return corpus.join(
        replies,
        partial(_assemble_token_ids, bits=bits, narrow=id_dtype),
        "doc_id bigint, ids array<int>",
    )


@releasing_memory
def piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Build a lookup table from each token `id` of a byte-level tokenizer to the bytes of its `piece`."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if (
        not isinstance(tokenizer.decoder, decoders.ByteLevel)
        or tokenizer.get_vocab_size() > MAX_PIECES
    ):
        raise ValueError(
            f"Decoding needs a byte-level tokenizer of at most {MAX_PIECES} pieces"
        )
    # Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    vocab = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, tok))
            if char_to_byte.keys() >= set(tok)
            else tok.encode()
        )
        for tok in vocab
    ]
    table = pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})
    return store(spark.createDataFrame(table).coalesce(1), "pieces")


def _concatenate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces of each document. A non-null `document` marks a document's first row."""

    def concat_documents(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(parts)
        data, offsets = from_binary(rows["piece"])
        doc_starts = np.flatnonzero(rows["document"].is_valid())
        joined = to_binary(data, np.append(offsets[doc_starts], len(data)))
        return pa.record_batch(
            {"document": rows["document"].take(doc_starts), "joined": joined}
        )

    pending = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["document"].is_valid())
        if len(doc_starts):
            yield concat_documents([*pending, batch.slice(0, doc_starts[-1])])
            pending = [batch.slice(doc_starts[-1])]
        else:
            pending.append(batch)
    if pending:
        yield concat_documents(pending)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer output and flush it infrequently. A worker's socket can deadlock when it is full in both directions."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) > OUTPUT_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, including special tokens, and keep all other columns.

    The ids are exploded and broadcast-joined with the piece table. This keeps each document's rows contiguous and in
    order, so they can be concatenated without a shuffle. Null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An existing `text` column is overwritten.
    """
    other_cols = encoded.drop("ids", "text").columns
    aliased_cols = [
        col(f"`{name.replace('`', '``')}`").alias(f"c{i}")
        for i, name in enumerate(other_cols)
    ]
    document = array(struct(*aliased_cols or [lit(0)])).alias("document")
    ids = coalesce("ids", array())
    starts = sequence(lit(1), greatest(size(ids), lit(1)), lit(IDS_PER_ROW))
    id_chunks = transform(starts, lambda start: F.slice(ids, start, IDS_PER_ROW)).alias(
        "ids"
    )
    rows = encoded.select(inline(arrays_zip(document, id_chunks)))
    pieces = broadcast(piece_table(encoded.sparkSession, tokenizer_path))
    piece_cols = []
    for pos in range(IDS_PER_ROW):
        rows = rows.withColumn("id", get("ids", pos)).join(
            pieces.toDF("id", f"piece{pos}"), "id", "left"
        )
        piece_cols.append(coalesce(f"piece{pos}", lit(b"")))
    schema = StructType([rows.schema["document"], StructField("joined", BinaryType())])
    concatenate = with_memory_release(
        lambda batches: _buffer_batches(_concatenate_pieces(batches))
    )
    joined = rows.select("document", concat(*piece_cols).alias("piece")).mapInArrow(
        concatenate, schema
    )
    restored_cols = [
        col(f"document.c{i}").alias(name) for i, name in enumerate(other_cols)
    ]
    return joined.select(
        *restored_cols, make_valid_utf8(col("joined").cast("string")).alias("text")
    )


def summarise_encoded(
    encoded: DataFrame, tokenizer_path: str, with_ids: bool = False
) -> DataFrame:
    """Decode `encode` output and return doc_id, n_tokens, ids_sha256, decoded_sha256 and optionally token_ids."""
    digest = sha2(btrim(to_json("ids"), lit("[]")), 256)
    summary = [
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        digest.alias("ids_sha256"),
    ]
    id_cols = ["token_ids"] if with_ids else []
    decoded = decode(
        encoded.withColumn("token_ids", col("ids")).select(*summary, *id_cols, "ids"),
        tokenizer_path,
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("text", 256).alias("decoded_sha256"),
        *id_cols,
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    path = vocabulary_path(TOKENIZER)
    return summarise_encoded(encode(read_corpus_table(spark, data_dir), path), path)
