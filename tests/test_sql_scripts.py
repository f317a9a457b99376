"""SQL scripts over countries that are stored apart."""

from __future__ import annotations

import pytest

from tidemart.plans.sql_steps import SEARCH_TABLES, run_script, searches_with_clicks
from tidemart.sources.tables import read_countries


@pytest.fixture
def folder(spark, tmp_path):
    """Country 2 has no keywords; country 3 has one more column, and no clicks."""
    searches = {1: ([(1, 10, "a"), (2, 10, "A"), (3, 11, "")], "id long, date_diff int, q_kw string"),
                2: ([(1, 10), (2, 12)], "id long, date_diff int"),
                3: ([(1, 10, "b", 7)], "id long, date_diff int, q_kw string, extra int")}
    clicks = {1: [(1, 1), (2, 1), (3, None)], 2: [(1, 2)]}
    for country, (rows, schema) in searches.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/session_search/country_id={country}")
    for country, rows in clicks.items():
        spark.createDataFrame(rows, "id long, id_search long").write.parquet(f"{tmp_path}/session_click/country_id={country}")
    return str(tmp_path)


ROWS = [(1, 10, 2, 1, 2), (1, 11, 1, 0, 1), (2, 10, 1, 0, 0), (2, 12, 1, 1, 0), (3, 10, 1, 0, 1)]


def test_default_script(spark, folder):
    def run(**parameters):
        return sorted(map(tuple, searches_with_clicks(spark, folder, **parameters).collect()))

    assert run() == ROWS
    assert run(countries=[2]) == ROWS[2:4]
    assert run(countries=[3, 99]) == ROWS[4:]
    assert run(countries=[99]) == run(countries=[]) == []
    assert run(first_day=11) == [ROWS[1], ROWS[3]]
    assert run(first_day=10, last_day=10, countries=[1, 2]) == [ROWS[0], ROWS[2]]
    assert not spark.catalog.listTables()


def test_only_chosen_folders_are_opened(spark, folder):
    files = read_countries(spark, f"{folder}/session_search", SEARCH_TABLES["session_search"], [1, 3]).inputFiles()
    assert files and all("country_id=1/" in f or "country_id=3/" in f for f in files)


def test_parameters_of_any_type(spark, folder):
    script = "CREATE TEMPORARY VIEW v AS SELECT * FROM session_search WHERE q_kw = word; SELECT country_id, id, share FROM v"
    assert [tuple(r) for r in run_script(spark, script, folder, SEARCH_TABLES, {"word": "it's", "share": 0.5}).collect()] == []
    assert [tuple(r) for r in run_script(spark, script, folder, SEARCH_TABLES, {"word": "b", "share": 0.5}).collect()] == [(3, 1, 0.5)]
