"""Larger tables give more tasks, not tasks that hold more. All ids here are made up for the tests."""

import re

from helpers import spark_rows

from carehouse import jobs
from carehouse.functions import joins
from carehouse.operators.quality import find_orphan_measures


def test_orphan_search_deals_ids_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    passage = spark.createDataFrame([(i,) for i in [*range(100), 7, 99, 99, None]], "id_passage long")
    hospitalisation = spark.createDataFrame([(1,), (2,)], "id_hospitalisation long")
    fact = spark.createDataFrame([(i, 1) for i in range(98)] + [(None, None)], "id_passage long, id_hospitalisation long")
    found = find_orphan_measures(passage, hospitalisation, fact)
    assert spark_rows(found) == [("hospitalisation", 2, 1), ("passage", 98, 1), ("passage", 99, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+L, 11\)", plan)


def test_buckets_keep_their_size_as_the_facts_grow():
    for facts in (1_000, 25_000_000, 150_000_000):
        assert facts / jobs.bucket_count(facts) < 1_100_000
