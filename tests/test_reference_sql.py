"""The per-file landing checks against their DuckDB reference SQL on sf0.001 and on the
odd tables (nulls, repeats, repeated keys)."""

import duckdb
import pytest

from tillhouse.plans import queries as Q

CASES = {
    "check_missing": Q.CHECK_MISSING_SQL,
    "check_allowed_values": Q.CHECK_ALLOWED_VALUES_SQL,
    "check_pattern": Q.CHECK_PATTERN_SQL,
    "check_format": Q.CHECK_FORMAT_SQL,
    "check_row_count": Q.CHECK_ROW_COUNT_SQL,
    "check_failed_rows": Q.CHECK_FAILED_ROWS_SQL,
}
TABLES = ["pos_lines", "customer_feed", "product_feed", "store_feed", "employee_feed", "promo_feed", "rate_payloads"]


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = str(data_dir / scale)
    got = sorted(tuple(r) for r in getattr(Q, name)(spark, folder).collect())
    assert got == _duck(folder, CASES[name])
