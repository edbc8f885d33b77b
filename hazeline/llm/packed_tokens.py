"""Bit-packed storage for token ids, using the minimum bit width for the vocabulary.

    <folder>/tokens/shard-<number>-<unique>.bin    token ids, sorted by doc_id across shards
    <folder>/index/*.parquet                       one row per document

A shard is a sequence of blocks of 64 ids. Each block consists of `bits` little-endian 64-bit words, packed LSB first;
the last block is zero-padded. Block b therefore starts at byte `8 * bits * b`, and any range of ids can be read
with one seek and unpacked with a few array operations. The index columns are doc_id, n_tokens, start (the document's
global token offset), file, block_offset (the byte offset of its first block), skip (the number of ids in that block
that belong to earlier documents) and bits.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64

from hazeline.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    iter_text_blocks,
    to_lists,
)
from hazeline.llm.corpus import doc_id, read_corpus_table, select_texts
from hazeline.llm.raw_files import create_file, open_file
from hazeline.llm.stages import get_shuffle_partitions, store
from hazeline.llm.vocabularies import vocabulary_path
from hazeline.llm.word_encoder import ID_TYPE, WordEncoder
from hazeline.sources.folders import Folder
from hazeline.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 64
TEXT_BLOCK_BYTES = 6 << 20
# Reads of adjacent documents are coalesced, up to about this many ids.
READ_IDS = 1 << 16

_PLACEMENT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, shard int, file string, position bigint"
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids into blocks, zero-padding the last block."""
    lanes = (
        np.pad(ids, (0, -len(ids) % BLOCK_IDS))
        .reshape(-1, BLOCK_IDS)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 64)
        words[word_idx] |= lane << shift
        if shift + bits > 64:
            words[word_idx + 1] |= lane >> 64 - shift
    return words.T.tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """Unpack complete blocks into token ids, including any padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((BLOCK_IDS, words.shape[1]), ID_TYPE)
    for lane_idx in range(BLOCK_IDS):
        word_idx, shift = divmod(lane_idx * bits, 64)
        lane = words[word_idx] >> shift
        if shift + bits > 64:
            lane |= words[word_idx + 1] << 64 - shift
        lanes[lane_idx] = lane & (1 << bits) - 1
    return lanes.T.ravel()


def read_ids(
    file: pa.NativeFile, bits: int, block_offset: int, skip: int, count: int
) -> np.ndarray:
    """Read `count` ids, starting `skip` ids into the block at byte `block_offset`."""
    num_bytes = 8 * bits * -(-(skip + count) // BLOCK_IDS)
    data = file.read_at(num_bytes, block_offset)
    if len(data) < num_bytes:
        raise EOFError("A token file is shorter than its index says")
    return unpack_ids(data, bits)[skip : skip + count]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    encoder = WordEncoder(definition)
    filename, stream = create_file(folder, f"shard-{shard_id:07}")
    pending, num_tokens = np.empty(0, ID_TYPE), 0
    with stream:
        for block in iter_text_blocks(batches, TEXT_BLOCK_BYTES):
            ids, offsets = encoder.encode_texts(block["text"])
            pending = np.concatenate([pending, np.insert(ids, offsets[1:], end_id)])
            full_blocks, pending = np.split(
                pending, [len(pending) - len(pending) % BLOCK_IDS]
            )
            stream.write(pack_ids(full_blocks, bits))
            lengths = np.diff(offsets) + 1
            positions, num_tokens = num_tokens + lengths_to_offsets(lengths)[
                :-1
            ], num_tokens + int(lengths.sum())
            location = {
                "shard": np.full(len(block), shard_id, np.int32),
                "file": pa.repeat(filename, len(block)),
            }
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": lengths,
                    **location,
                    "position": positions,
                }
            )
        stream.write(pack_ids(pending, bits))


def write_packed(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 160 << 20,
) -> None:
    """Tokenize each document without truncation, append `end_id`, and write the packed ids to `folder`.

    `folder` must be new or empty, and accessible to all executors. A null or empty text encodes to just `end_id`.
    Null doc_ids sort first; rows with duplicate doc_ids are all kept, ordered by text hash. Each shard is written
    by one task, which caches word encodings. The index is written last.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    bits = max(
        end_id, *WordEncoder(definition).tokenizer.get_vocab().values()
    ).bit_length()
    texts = select_texts(docs, doc_id())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        -(-total_bytes // shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts.repartitionByRange(
        num_shards, *sort_keys, spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    write_shard = partial(
        _write_shard,
        folder=target.uri("tokens"),
        definition=definition,
        end_id=end_id,
        bits=bits,
    )
    placements = store(
        sorted_df.mapInArrow(write_shard, _PLACEMENT_SCHEMA), "token-placement"
    )

    sizes = placements.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("before"),
    )
    placements.join(shard_starts, "shard").selectExpr(
        "doc_id",
        "n_tokens",
        "before + position AS start",
        "file",
        f"position div {BLOCK_IDS} * {8 * bits} AS block_offset",
        f"position % {BLOCK_IDS} AS skip",
        f"{bits} AS bits",
    ).sortWithinPartitions("start").write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of document locations for a packed token dataset."""
    return spark.read.parquet(f"{folder}/index")


def _iter_contiguous_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (filename, index rows) for each run of documents stored contiguously in one file."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        gaps = starts - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        bounds = np.unique(
            np.concatenate(
                [
                    find_run_offsets(keys)
                    for keys in (gaps, file_ids, starts // READ_IDS)
                ]
            )
        )
        for start, end in pairwise(bounds):
            yield batch["file"][start].as_py(), batch.slice(start, end - start)


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for filename, ranges in groupby(_iter_contiguous_ranges(batches), itemgetter(0)):
        with open_file(f"{folder}/{filename}") as file:
            for _, rows in ranges:
                first_row, offsets = rows.slice(0, 1).to_pylist()[
                    0
                ], lengths_to_offsets(rows["n_tokens"].to_numpy())
                ids = read_ids(
                    file,
                    first_row["bits"],
                    first_row["block_offset"],
                    first_row["skip"],
                    int(offsets[-1]),
                )
                checksums = pa.array(
                    [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                    pa.int64(),
                )
                result = rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids_crc32", checksums
                )
                yield result.append_column("ids", to_lists(ids.view(np.int32), offsets))


def read_packed(index: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Read the documents for any subset of `read_index` rows, loading only the blocks that contain them.

    Returns doc_id, start, n_tokens, ids_crc32 and, if `with_ids` is set, ids. The checksum is computed over the ids
    as little-endian 32-bit integers.
    """
    columns = [
        "doc_id bigint",
        "start bigint",
        "n_tokens bigint",
        "ids_crc32 bigint",
    ] + ["ids array<int>"] * with_ids
    tokens_uri = Folder(index.sparkSession, folder).uri("tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(range(len(columns)))
            for batch in _read_documents(batches, tokens_uri)
        )

    partitioned = index.repartition(
        get_shuffle_partitions(index), expr(f"start div {READ_IDS}")
    ).sortWithinPartitions("start")
    return partitioned.mapInArrow(read_partition, ", ".join(columns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and read back each document's offset, token count and checksum."""
    folder = new_scratch_path(spark, "packed-tokens")
    write_packed(
        read_corpus_table(spark, data_dir), folder, vocabulary_path(TOKENIZER), END_ID
    )
    return read_packed(read_index(spark, folder), folder, with_ids=False)
