"""Verify that each built-in query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hazeline.catalogue import get_builtin_queries
from hazeline.operators.joins import BROADCAST_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_builtin_queries().items() if query.sql
}

# Disable broadcasts so every join takes its large-table path, and use a non-UTC session time zone.
ADVERSARIAL_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}


def compare_selected(request, spark, data_dir: str) -> dict[str, Future]:
    """Compare query results against reference SQL for the selected tests that use the requesting fixture.

    Comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def compare_query(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name].run(spark, data_dir),
            QUERIES_WITH_SQL[name].sql,
            data_dir,
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    return compare_selected(request, spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, data_dir)
    session = spark.newSession()
    for key, value in ADVERSARIAL_CONF.items():
        session.conf.set(key, value)
    return compare_selected(request, session, str(data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_with_adversarial_conf(
    on_awkward_tables, name
):
    on_awkward_tables[name].result()
