"""A warehouse stored in buckets: joins without a shuffle, and writes that keep it so.

All deliveries and counts here are made up for the tests.
"""

import pytest
from fixtures import GOLDEN_LINES, lines_to_rows, write_inputs
from helpers import spark_rows
from pyspark.sql import functions as F

from carehouse.operators.star import join_bucketed_measures, join_visit_measures
from carehouse.plans.load import FeedBatch, load_feed
from carehouse.plans.warehouse import Warehouse
from carehouse.schemas import LARGE_TABLES
from carehouse.sources.stored import read_table


@pytest.fixture()
def only_large_joins(spark):
    """Tables as small as these would be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_join_in_place_after_every_kind_of_write(spark, scratch, only_large_joins):
    folder = write_inputs(spark, f"{scratch}/in", lines_to_rows(GOLDEN_LINES))
    batch = FeedBatch(*(read_table(spark, folder, n) for n in ("er_feed", "deliveries", "departements_src")))
    plain, bucketed = (Warehouse(spark, f"kept_{b or 'plain'}", f"{scratch}/wh{b}", b) for b in (None, 4))
    for step in ("overwrite", "append", "delete"):
        for wh in (plain, bucketed):
            if step == "delete":
                for name, key in (("passage", "id_passage"), ("urgence_covid", "id_urgence_covid")):
                    wh.delete(name, wh.table(name).where(F.col(key) % 3 == 0).select(F.col(key).alias("id"), "year"))
            else:
                load_feed(wh, batch, step)
        for name in LARGE_TABLES:
            assert spark_rows(bucketed.table(name)) == spark_rows(plain.table(name)), (step, name)
        large = [bucketed.table(n) for n in ("urgence_covid", "passage", "hospitalisation")]
        joined, visits = join_bucketed_measures(*large), join_visit_measures(*large[:2])
        for df in (joined, visits):
            assert "SortMergeJoin" in _plan(df) and "Exchange" not in _plan(df)
        assert spark_rows(visits) == spark_rows(join_visit_measures(plain.table("urgence_covid"), plain.table("passage")))
        assert joined.count() == visits.count() > 0
    assert "Exchange" in _plan(join_visit_measures(plain.table("urgence_covid"), plain.table("passage")))
