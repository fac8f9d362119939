"""The sales forecast against a direct least-squares solve."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import duck_views, scale_dir
from visitlens.plans import journeys
from visitlens.plans.forecast import sales_forecast, sales_forecast_of
from visitlens.sources.tables import SESSION_SCHEMA

DAILY_SALES_SQL = f"""
WITH {journeys.VISITS_CTE_SQL},
days AS (SELECT fullVisitorId, visitId, min(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS day FROM web_sessions
         WHERE regexp_full_match(date, '[0-9]{{8}}') GROUP BY ALL)
SELECT channel, day, coalesce(sum(revenue), 0)::DOUBLE / 1000000 FROM visits JOIN days USING (fullVisitorId, visitId) WHERE day IS NOT NULL GROUP BY ALL
"""


def solved(sales):
    """{(channel, date): (forecast, error)} for the 365 days after the history, from (channel, day, revenue) rows."""
    first, last = min(r[1] for r in sales), max(r[1] for r in sales)
    days = (last - first).days + 1
    row = lambda i: [i / days] + [float((first + dt.timedelta(i)).weekday() == w) for w in range(7)]
    design, ahead = np.array([row(i) for i in range(days)]), np.array([row(days + i) for i in range(365)])
    result = {}
    for channel in {r[0] for r in sales}:
        sold = np.zeros(days)
        for name, day, revenue in sales:
            if name == channel:
                sold[(day - first).days] += revenue
        weights = np.linalg.lstsq(design, sold, rcond=None)[0]
        error = np.sqrt(((design @ weights - sold) ** 2).mean())
        result |= {(channel, (last + dt.timedelta(i + 1)).strftime("%Y%m%d")): (value, error) for i, value in enumerate(ahead @ weights)}
    return result


def agree(found, expected):
    rows = {(r["channelGrouping"], r["date"]): (r["forecast"], r["typical_error"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    assert all(np.allclose(rows[key], expected[key], rtol=0, atol=0.00501) for key in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_least_squares(spark, scale):
    agree(sales_forecast(spark, scale_dir(scale)), solved(duck_views(scale_dir(scale)).execute(DAILY_SALES_SQL).fetchall()))


def test_short_histories_and_bad_dates(spark):
    """Sessions made up for the test: (visit, date, channel, revenue in units)."""
    def table(rows):
        made = [{"fullVisitorId": "v", "visitId": i, "visitStartTime": i, "date": day, "channelGrouping": c,
                 "totals": {"transactionRevenue": None if r is None else r * 1_000_000}} for i, day, c, r in rows]
        return spark.createDataFrame([tuple(m.get(f.name) for f in SESSION_SCHEMA) for m in made], SESSION_SCHEMA)

    rows = [(1, "20170101", "A", 10), (2, "20170108", "A", 24), (3, "20170104", "B", None), (4, "20170230", "A", 99), (5, None, "C", 5)]
    day = dt.date(2017, 1, 1)
    expected = solved([("A", day, 10), ("A", day + dt.timedelta(7), 24), ("B", day + dt.timedelta(3), 0)])
    agree(sales_forecast_of(table(rows)), expected)
    agree(sales_forecast_of(table(rows + [(1, "20170102", "A", 10)])), expected)  # goes on past midnight
    assert sales_forecast_of(table(rows[:1] + rows[2:])).count() == sales_forecast_of(table([])).count() == 0
