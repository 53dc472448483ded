"""Tests for JDBC publishing, using a Derby database embedded in the Spark process."""

import uuid

import pytest

from tests.support import collect_multiset
from tierhouse.sources.jdbc import SqlDatabase


@pytest.fixture
def database():
    return SqlDatabase(
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.mark.parametrize("connections", [1, 3])
def test_load_overwrites_table_schema_and_data(spark, frame, database, connections):
    database = SqlDatabase(database.url, connections=connections)
    texts = [None, "", " Padded ", "Chèque \U0001f600", "x" * 100_000]
    source_df = frame(
        list(zip(texts, [None, -1.5, 0.1, 0.7, 1e300], strict=True)),
        "Note string, x double",
    )
    database.replace("fact", spark.range(9))
    assert database.load("fact", source_df) == 5
    loaded_df = database.load_and_read_back("fact", source_df, split_by="x")
    assert loaded_df.dtypes == source_df.dtypes
    assert loaded_df.rdd.getNumPartitions() == connections
    assert collect_multiset(loaded_df) == collect_multiset(source_df)


def test_load_retries_when_rows_are_duplicated(spark, database, monkeypatch):
    original_replace = SqlDatabase.replace
    duplicate_counts = iter([1, 0, 1, 1, 1])

    def replace_with_duplicates(self, table, df):
        original_replace(self, table, df.union(df.limit(next(duplicate_counts))))

    monkeypatch.setattr(SqlDatabase, "replace", replace_with_duplicates)
    assert (
        database.load("fact", spark.range(3)) == database.row_count(spark, "fact") == 3
    )
    with pytest.raises(RuntimeError, match="after 3 loads"):
        database.load("fact", spark.range(3))


def test_connection_uses_session_config_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    session = spark.newSession()
    assert SqlDatabase.from_session(session) is None
    session.conf.set("spark.tierhouse.jdbc.url", "jdbc:postgresql://db.invalid/reports")
    session.conf.set("spark.tierhouse.jdbc.password", "made-up")
    database = SqlDatabase.from_session(session)
    assert database == SqlDatabase(
        "jdbc:postgresql://db.invalid/reports", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
