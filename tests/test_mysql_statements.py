"""Tests for the SQL that DatabaseStore generates for MySQL, compared as text without a connection."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import create_df
from windfare import schemas
from windfare.sources.database import Database, DatabaseStore

PRICES_TABLE = schemas.DIM_PRICES.named("prices")
COLUMNS = "`brent_key`, `series`, `price_date`, `price`"


@dataclass(frozen=True)
class RecordingStore(DatabaseStore):
    """Fake store that records SQL. Simulates an existing ``prices`` table and stages each row ``times`` times."""

    times: int = 1
    transactions: list[list[str]] = field(default_factory=list)
    staged: dict[str, int] = field(default_factory=dict)

    def _transact(self, *statements):
        self.transactions.append(
            [
                re.sub("prices_[0-9a-f]{8}", "staged", statement)
                for statement in statements
            ]
        )

    def _write(self, table, rows, count):
        self.staged[table.name] = self.times * count

    def _row_count(self, name):
        return self.staged[name]

    def _exists(self, name):
        return name == PRICES_TABLE.name or name in self.staged

    def _quoted_columns(self, name):
        return {column: self.database.quoted(column) for column in PRICES_TABLE.columns}


@pytest.fixture
def mysql():
    # Dummy JDBC URL used only in tests.
    return Database("jdbc:mysql://database.invalid/star")


@pytest.fixture
def rows(spark):
    return create_df(spark, PRICES_TABLE, [(1, "RBRTE", date(2025, 6, 2), 64.5)])


def test_create_table_uses_auto_increment_microsecond_precision_and_binary_collation(
    spark, mysql
):
    store = RecordingStore(spark, mysql)
    store.create(
        schemas.DIM_RATES,
        ["currency_key"],
        ["home_code", "time_last_update_utc"],
        first_generated=7,
    )
    assert store.transactions == [
        [
            "CREATE TABLE dim_currency_rates (`currency_key` BIGINT NOT NULL AUTO_INCREMENT, "
            "`home_code` LONGTEXT COLLATE utf8mb4_0900_bin, `base_code` LONGTEXT COLLATE utf8mb4_0900_bin, "
            "`usd_rate` DOUBLE PRECISION, `eur_rate` DOUBLE PRECISION, `time_last_update_utc` DATETIME(6), "
            "PRIMARY KEY (`currency_key`))",
            "CREATE INDEX dim_currency_rates_lookup ON dim_currency_rates (`home_code`(191), `time_last_update_utc`)",
        ]
    ]


def test_overwrite_avoids_implicit_commit_mid_transaction(spark, mysql, rows):
    store = RecordingStore(spark, mysql)
    store.overwrite(PRICES_TABLE, rows)
    insert_sql = f"INSERT INTO prices ({COLUMNS}) SELECT {COLUMNS} FROM staged s"
    assert store.transactions == [
        ["DELETE FROM prices", insert_sql],
        ["DROP TABLE staged"],
    ]


def test_append_without_keys_preserves_order_and_deduplicates_retried_rows(
    spark, mysql, rows
):
    store = RecordingStore(spark, mysql, times=2)
    insert_columns = COLUMNS.removeprefix("`brent_key`, ")
    store.append(PRICES_TABLE.without("brent_key"), rows)
    dedup_subquery = f"(SELECT DISTINCT {insert_columns}, `windfare_row` FROM staged)"
    assert store.transactions[0] == [
        f"INSERT INTO prices ({insert_columns}) SELECT {insert_columns} FROM {dedup_subquery} s ORDER BY `windfare_row`"
    ]


def test_apply_changes_never_selects_from_target_table(spark, mysql, rows):
    store = RecordingStore(spark, mysql)
    target_table = PRICES_TABLE.without("series").without("price_date")
    store.apply_changes(
        target_table, rows.withColumn("action", F.lit("updated")), ["brent_key"]
    )
    key_match_sql = "FROM staged s WHERE s.`brent_key` = prices.`brent_key`"
    assert store.transactions[:2] == [
        ["CREATE INDEX staged_key ON staged (`brent_key`)"],
        [
            f"DELETE FROM prices WHERE EXISTS (SELECT 1 {key_match_sql} AND s.`action` = 'deleted')",
            f"UPDATE prices SET `price` = (SELECT DISTINCT s.`price` {key_match_sql}) "
            f"WHERE EXISTS (SELECT 1 {key_match_sql} AND s.`action` = 'updated')",
            "INSERT INTO prices (`brent_key`, `price`) SELECT `brent_key`, `price` FROM staged s "
            "WHERE s.`action` = 'inserted'",
        ],
    ]


def test_connections_enable_cursor_fetch_and_batching_unless_overridden(mysql):
    assert mysql.settings == {
        "useCursorFetch": "true",
        "rewriteBatchedStatements": "true",
        "url": mysql.url,
    }
    assert (
        Database(mysql.url, {"useCursorFetch": "false"}).settings["useCursorFetch"]
        == "false"
    )
    assert list(Database("jdbc:derby:memory:star").settings) == ["url"]
