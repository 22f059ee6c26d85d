"""Check queries that can be expressed in SQL against their SQL equivalents on three test lakes."""

import pytest

from barolake import schemas
from barolake.catalog import QUERIES
from barolake.equivalent_sql import load_statement
from tests.comparing import collect_sorted_rows, collect_sql_rows


def test_silver_has_one_intact_valid_message_per_event_id(spark, folder):
    silver_df = QUERIES["silver_job"](spark, folder)
    columns = ", ".join(schemas.SILVER.names)
    valid_rows = set(
        collect_sql_rows(
            folder, f"SELECT {columns} FROM ({load_statement('valid_messages')})"
        )
    )
    assert silver_df.schema == schemas.SILVER
    assert set(collect_sorted_rows(silver_df)) <= valid_rows
    assert sorted(collect_sorted_rows(silver_df, "event_id")) == sorted(
        {row[:1] for row in valid_rows}
    )
