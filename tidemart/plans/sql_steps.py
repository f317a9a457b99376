"""Jobs kept as SQL scripts, run over the separately stored tables of chosen countries.

A script has several statements; later ones use the temporary views of
earlier ones, and the rows of the last one are the result. Each run has a
session of its own, which takes its views and variables with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import prepare
from tidemart.sources.tables import read_countries

#: Searches per country and day, how many led to a click, and distinct keywords. NULL days mean no limit.
SEARCHES_WITH_CLICKS = """
CREATE TEMPORARY VIEW searched AS
SELECT country_id, date_diff, id, q_kw FROM session_search
WHERE date_diff >= coalesce(first_day, date_diff) AND date_diff <= coalesce(last_day, date_diff);

CREATE TEMPORARY VIEW clicked AS
SELECT DISTINCT country_id, id_search AS id FROM session_click WHERE id_search IS NOT NULL;

SELECT s.country_id, s.date_diff, count(*) AS searches, count(c.id) AS clicked, count(DISTINCT s.q_kw) AS keywords
FROM searched s LEFT JOIN clicked c ON c.country_id = s.country_id AND c.id = s.id
GROUP BY s.country_id, s.date_diff
"""


SEARCH_TABLES = {"session_search": "country_id smallint, date_diff int, id long, q_kw string",
                 "session_click": "country_id smallint, id_search long"}


def run_script(spark: SparkSession, script: str, folder: str, tables: Mapping[str, str], parameters: dict[str, Any] | None = None,
               countries: Sequence[int] | None = None) -> DataFrame:
    """Run a script over tables of ``folder``, of which it sees only the chosen countries' rows.

    ``tables`` maps their names to the columns to read.

    ``parameters`` become session variables, so views can use them as well;
    where a column has the same name, the column is meant. The result belongs
    to the run's own session; write it, or collect it, to use it elsewhere.
    """
    session = prepare(spark.newSession())
    for name, schema in tables.items():
        read_countries(session, f"{folder.rstrip('/')}/{name}", schema, countries).createTempView(name)
    for name, value in (parameters or {}).items():
        kind = session.createDataFrame([(value,)], ["value"]).dtypes[0][1] if value is not None else "int"
        session.sql(f"DECLARE VARIABLE `{name}` {kind} DEFAULT :value", {"value": value})
    return session.sql(f"BEGIN\n{script.strip().rstrip(';')};\nEND")


def searches_with_clicks(spark: SparkSession, folder: str, first_day: int | None = None, last_day: int | None = None,
                         countries: Sequence[int] | None = None) -> DataFrame:
    """Daily searches of each country, how many of them led to a click, and their distinct keywords."""
    return run_script(spark, SEARCHES_WITH_CLICKS, folder, SEARCH_TABLES,
                      {"first_day": first_day, "last_day": last_day}, countries)
