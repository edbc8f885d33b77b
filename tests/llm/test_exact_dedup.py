import pytest
from pyspark.sql.functions import lit

from hazeline.llm.exact_dedup import (
    EXACT_COPIES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
    merge_runs,
)
from hazeline.operators.joins import BROADCAST_SETTING
from tests.comparing import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm.texts import documents, sha256

DUPLICATE_ROWS = [(5, "a \t\nb"), (3, "a b"), (3, "a b"), (3, "a  b"), (None, "a\rb")]
EDGE_CASE_ROWS = [*DUPLICATE_ROWS, (1, " a b"), (2, "A b"), (8, None), (7, "")]


def test_sample_documents_match_sql(spark, data_dir):
    assert_matches_sql(exact_duplicates(spark, data_dir), EXACT_COPIES_SQL, data_dir)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    result_df = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    whitespace_duplicates = [
        (doc_id, 3, 5, sha256("a b")) for doc_id in (5, 3, 3, 3, None)
    ]
    other_rows = [
        (1, 1, 1, sha256(" a b")),
        (2, 2, 1, sha256("A b")),
        (8, 7, 2, sha256("")),
        (7, 7, 2, sha256("")),
    ]
    assert_same_rows(result_df.drop("kept"), whitespace_duplicates + other_rows)
    assert {row.doc_id for row in result_df.collect() if row.kept} == {1, 2, 3, 7}
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_keeps_one_row_per_group_and_preserves_columns(
    spark, configure, broadcast_bytes
):
    configure(
        {BROADCAST_SETTING: broadcast_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    long_text = "word " * 200_000
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, "alone"),
            (10, long_text),
            (11, long_text),
            (12, long_text + "x"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 7, None, 10, 12)],
    )


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (4, 2), (16, 1)])
def test_merges_runs_across_partitions_in_expected_rounds(spark, fan_in, rounds):
    ids_df = spark.range(0, 900, numPartitions=11)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id % 60)) AS text"
    )
    merged_df = merge_runs(compute_fingerprints(docs_df), fan_in, run_length=16).select(
        "keeper.doc_id", "size"
    )
    assert_same_rows(
        merged_df, [(0, 300)] + [(doc_id, 15) for doc_id in range(60) if doc_id % 3]
    )
    assert get_executed_plan(merged_df).count("Exchange hashpartitioning") == 2 + rounds


def test_hash_collision_does_not_drop_distinct_documents(spark):
    fingerprints_df = compute_fingerprints(documents(spark, "abcabca")).withColumn(
        "digest", lit(bytes(32))
    )
    assert_same_rows(
        merge_runs(fingerprints_df, fan_in=2).select("keeper.doc_id", "size"),
        [(0, 3), (1, 2), (2, 2)],
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
