"""Test the database jobs against an embedded Derby database in the Spark JVM."""

from dataclasses import replace

import pytest
from callboard.sources.jdbc import Database
from tests.support.derby import database_with
from tests.support.rows import make_call, line, make_location
from tests.support.sessions import configured
from tests.support.tables import datetime_at, sources, make_table_df


class RetryingDatabase(Database):
    """Simulates a task retry after commit by writing the first append to each table twice."""

    loaded = set()

    def append(self, table, df):
        for _ in range(1 if table in self.loaded else 2):
            super().append(table, df)
        self.loaded.add(table)


class FailingDatabase(Database):
    """Injects a failing statement at the end of a poll's transaction."""

    def execute(self, statements):
        statements = list(statements)
        super().execute(
            [*statements, "DELETE FROM missing_table"]
            if len(statements) > 1
            else statements
        )


@pytest.fixture
def database(spark):
    with database_with(
        spark,
        {"call_board": make_table_df(spark, "call_board", make_call(comments="first"))},
    ) as seeded_db:
        yield seeded_db


@pytest.fixture
def news(spark):
    return sources(
        spark,
        agency_event=[make_call(), make_call(num_1="C2")],
        common_event=[make_location()],
        evcom=[line("later ")],
    )


def count_tables(database):
    return database.numbers("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'")[
        0
    ]


def test_reads_connection_settings_from_spark_conf_and_omits_password_from_repr(spark):
    with pytest.raises(LookupError, match="spark.callboard.jdbc.url"):
        Database.from_conf(spark)
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:example://dispatch",
        "password": "made-up",
        "connections": "3",
    }
    with configured(
        spark, {f"spark.callboard.jdbc.{key}": value for key, value in settings.items()}
    ):
        database = Database.from_conf(spark)
    assert (database.url, database.options, database.connections) == (
        settings["url"],
        {"password": "made-up"},
        3,
    )
    assert "made-up" not in repr(database)
