"""Waves, reporting gaps and estimates of late figures on small, hand-counted tables.

All visits here are made up for the tests.
"""

import datetime as dt

import pytest

from carehouse.plans.surveillance import find_epidemic_waves, find_reporting_gaps, nowcast_recent_visits
from carehouse.schemas import DEPARTEMENT_SCHEMA


def _day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture()
def departments(spark):
    return spark.createDataFrame([("01", "One", "East"), ("02", "Two", "West")], DEPARTEMENT_SCHEMA)


def test_waves_cross_new_year_and_end_without_a_share(spark, departments):
    rows = [("01", "2022-12-30", 10, 100), ("01", "2022-12-31", 4, 100), ("01", "2023-01-01", 6, 100), ("01", "2023-01-02", 0, 100)]
    rows += [("01", "2023-01-20", 1, 10), ("02", "2023-01-01", 4, 100), ("01", None, 9, 9), ("02", "2023-02-01", 5, 0)]
    visits = spark.createDataFrame([(d, x and _day(x), s, t) for d, x, s, t in rows], "num_departement string, date_de_passage date, nombre_passage_corona int, nombre_passage_total int")
    found = sorted(map(tuple, find_epidemic_waves(visits, departments, days=1).collect()))
    assert found == [
        ("East", _day("2022-12-30"), _day("2022-12-30"), _day("2022-12-30"), 10.0),
        ("East", _day("2023-01-01"), _day("2023-01-01"), _day("2023-01-01"), 6.0),
        ("East", _day("2023-01-20"), _day("2023-01-20"), _day("2023-01-20"), 10.0),
    ]
    # Over seven days the first two make one wave, which lasts until its days have passed.
    found = sorted(map(tuple, find_epidemic_waves(visits, departments).collect()))
    assert found[0] == ("East", _day("2022-12-30"), _day("2023-01-05"), _day("2022-12-30"), 10.0)
    assert [r[1] for r in found] == [_day("2022-12-30"), _day("2023-01-20")]


def test_gaps_lie_within_the_span(spark, departments):
    days = ["2023-01-01", "2023-01-01", "2023-01-04", "2023-01-06"]
    lines = spark.createDataFrame([("01", _day(d)) for d in days], "dep string, date_de_passage date")
    found = sorted(map(tuple, find_reporting_gaps(lines, departments).collect()))
    assert found == [
        ("01", _day("2023-01-02"), _day("2023-01-03"), 2),
        ("01", _day("2023-01-05"), _day("2023-01-05"), 1),
        ("02", _day("2023-01-01"), _day("2023-01-06"), 6),
    ]
    assert find_reporting_gaps(lines.where("false"), departments).isEmpty()


def test_estimate_follows_how_earlier_days_filled_up(spark, departments):
    schema = "dep string, date_de_passage date, sursaud_cl_age_corona int, nbre_pass_tot int, delivery_id long, published_at timestamp"
    said = [("01", "2023-01-01", 0, 40, 1, "2023-01-01"), ("01", "2023-01-01", 0, 80, 2, "2023-01-02"), ("01", "2023-01-01", 0, 100, 3, "2023-01-20")]
    said += [("02", "2023-01-19", 0, 8, 3, "2023-01-20"), ("02", "2023-01-20", 0, 4, 3, "2023-01-20"), ("02", "2023-01-20", 1, 9, 3, "2023-01-20")]
    rows = [(d, _day(x), a, n, i, dt.datetime.fromisoformat(p)) for d, x, a, n, i, p in said]
    observations = spark.createDataFrame(rows, schema)
    sent = observations.select("delivery_id", "published_at").distinct()
    found = sorted(map(tuple, nowcast_recent_visits(observations, sent, departments).collect()))
    assert found == [(_day("2023-01-19"), "West", 1, 8, 0.8, 10.0), (_day("2023-01-20"), "West", 0, 4, 0.4, 10.0)]
    recent = observations.where("date_de_passage > '2023-01-10'")
    assert {r["estimate"] for r in nowcast_recent_visits(recent, sent, departments).collect()} == {None}
