import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hazeline.llm.arrays import (
    from_varints,
    lengths_to_offsets,
    iter_text_blocks,
    to_varints,
)
from hazeline.llm.graph import find_connected_components
from hazeline.llm.stages import salted_join, store, sum_over_partitions
from hazeline.llm.words import split_on_whitespace
from tests.builders import create_df
from tests.comparing import assert_same_rows

fuzz_settings = settings(deadline=None, database=None, derandomize=True)


@fuzz_settings
@given(st.lists(st.lists(st.integers(0, 2**62))))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, rows)))
    assert [array.tolist() for array in from_varints(to_varints(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


@fuzz_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\x00 \n\x1c", "abcdefg"])).map("".join),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text.lower()) for text in texts]
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected_words = sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(expected_words))
        == len(set(words.hashes()))
        == len(set(zip(expected_words, words.hashes())))
    )


def test_text_blocks_are_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (n * 37 % 900) for n in range(100)]})
    first, *others = (
        [len(block) for block in iter_text_blocks(table.to_batches(size), 2000)]
        for size in (1, 7, 100)
    )
    assert others == [first, first] and sum(first) == 100 and max(first) < 12


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 16})
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS k")
    joined_df = salted_join(
        skewed_df,
        create_df(spark, "k bigint, v int", [(-1, 7), (1, 8)]),
        ["k"],
        by="id",
        how="left",
    )
    assert_same_rows(joined_df.groupBy("v").count(), [(7, 3000), (8, 1), (None, 5999)])
    assert (
        joined_df.groupBy(spark_partition_id())
        .agg(count("v").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 1000
    )


def test_sums_arrays_over_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (np.bincount(batch["id"], minlength=10_000) for batch in batches),
            np.zeros(10_000),
        )

    total = sum_over_partitions(
        spark.range(5000).union(spark.range(3)), compute_histogram, (2, 5000)
    )
    assert total.tolist() == [[2] * 3 + [1] * 4997, [0] * 5000]


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10, 70), 60)
    edges_df = create_df(
        spark, "a int, b int", [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    )
    assert_same_rows(
        find_connected_components(edges_df, store),
        [(2, 1)] + [(node, 10) for node in range(11, 70)],
    )
