"""Each hitters job against its DuckDB SQL, on the sf0.01 tables and the odd copy.

The odd tables hold nulls, repeated rows and repeated keys in every column that allows them.
"""

from __future__ import annotations

import pytest

from statline.plans import hitters
from tests.conftest import SQL_DIR, assert_same_rows, data_dir, duck_for, expected_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
STREAMING = {"ingest_roster_csv_stream", "streaming_salary_by_league"}
ELSEWHERE = {"trusted_player_seasons"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in NAMES if n not in STREAMING | ELSEWHERE])
def test_job_matches_duckdb_sql(spark, scale, name):
    path = data_dir(scale)
    job = getattr(hitters, name)
    df = job(spark, path)
    cols, expected = expected_rows(duck_for(path), name)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
