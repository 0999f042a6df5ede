"""Trusted rows, held-out salaries and drift against plain Python and NumPy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from statline.operators import drift, ordering
from statline.plans import roster_drift, trusted_seasons
from statline.plans.hitters import COUNT_COLUMNS, STAT_COLUMNS
from statline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_for, expected_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trusted_seasons_match_duckdb_sql(spark, scale):
    path = data_dir(scale)
    found = trusted_seasons.trusted_player_seasons(spark, path)
    cols, expected = expected_rows(duck_for(path), "trusted_player_seasons")
    assert found.columns == cols
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_problems_and_quarantine(spark, tmp_path):
    """Rows made up for the test."""
    good = dict.fromkeys(COUNT_COLUMNS, 1)
    rows = [
        (1, " ab ", None, "e", " ", good),
        (2, "zz", "a", None, None, good | {"errors": -1, "hits": 5, "c_runs": None}),
        (3, None, None, None, "n", dict.fromkeys(COUNT_COLUMNS)),
    ]
    names = ["record_id", *trusted_seasons.CODE_COLUMNS, *COUNT_COLUMNS]
    schema = "record_id long, " + ", ".join(
        [f"{c} string" for c in trusted_seasons.CODE_COLUMNS] + [f"{c} long" for c in COUNT_COLUMNS]
    )
    table = spark.createDataFrame([(*r[:5], *[r[5][c] for c in COUNT_COLUMNS]) for r in rows], schema)
    clubs = spark.createDataFrame([("AB", "N", "W")], "team_code string, league string, division string")
    written = trusted_seasons.write_by_trust(trusted_seasons.with_problems(table, clubs), str(tmp_path / "out"))
    assert set(names) < set(written.columns)
    found = {r["record_id"]: r for r in written.collect()}
    assert [found[1][c] for c in trusted_seasons.CODE_COLUMNS] == ["AB", "N", "E", None]
    assert found[1]["problems"] == [] and found[3]["problems"] == []
    assert found[2]["problems"] == ["unknown_club", "negative_count", "season_above_career"]
    assert {i: r["trusted"] for i, r in found.items()} == {1: True, 2: False, 3: True}
    nothing = trusted_seasons.with_problems(table.limit(0), clubs)
    assert trusted_seasons.write_by_trust(nothing, str(tmp_path / "empty")).count() == 0


def test_rank_within_shares_ranks_and_skips_nulls(spark):
    rows = [(1, 5.0), (1, 5.0), (1, 7.0), (1, None), (None, 2.0), (None, 1.0), (2, None)]
    found = ordering.rank_within(spark.createDataFrame(rows, "g int, x double"), "g", "x").collect()
    expected = [(1, 5.0, 1), (1, 5.0, 1), (1, 7.0, 3), (1, None, None), (None, 2.0, 2), (None, 1.0, 1), (2, None, None)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def largest_difference(own: np.ndarray, theirs: np.ndarray) -> float | None:
    if not len(own) or not len(theirs):
        return None
    at = np.concatenate([own, theirs])
    shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (own, theirs)]
    return float(np.abs(shares[0] - shares[1]).max())


def test_distances_of_separate_equal_and_empty_columns(spark):
    own = spark.createDataFrame([("a", 1.0, 1, None), ("a", 2.0, 2, 3), ("b", 9.0, 1, None)], "g string, x double, y int, z int")
    reference = spark.createDataFrame([(5.0, 1, None), (float("nan"), 2, None)], "x double, y int, z int")
    found = drift.distribution_distances(own, reference, ["x", "y", "z"], "g").collect()
    assert {(r["g"], r["column"]): r["distance"] for r in found} == {
        ("a", "x"): 1.0, ("b", "x"): 1.0, ("a", "y"): 0.0, ("b", "y"): 0.5,
    }
