"""The published warehouse: one commit for all tables, appends without copies, standing reports.

All deliveries and counts here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from fixtures import GOLDEN_LINES, lines_to_rows, write_inputs
from helpers import spark_rows

from carehouse import jobs
from carehouse.operators.quality import check_foreign_keys, check_primary_keys
from carehouse.plans.check_load import check_appended_rows
from carehouse.plans.load import FeedBatch, append_feed_batch, build_warehouse
from carehouse.plans.withdraw import withdraw_resent_files
from carehouse.sources.stored import read_table

DAY = dt.date(2023, 3, 1)
STORED = {
    "passage": [(1, 5, 10, 2, 3, 4, 6, 2023), (1, 1, 1, 1, 0, 1, 0, 2023), (2, None, None, None, None, None, None, 2022)],
    "hospitalisation": [(1, 4, 2, 2, 2023), (2, None, None, None, 2022)],
    # The last fact refers to measures that aren't there; the next load takes their ids.
    "urgence_covid": [(1, DAY, 1, 1, 5, "01", 2023), (2, dt.date(2022, 1, 1), 2, 2, 0, "971", 2022), (3, DAY, 4, 4, 6, "01", 2023)],
}


@pytest.fixture()
def folder(spark, tmp_path):
    return write_inputs(spark, str(tmp_path / "in"), lines_to_rows(GOLDEN_LINES), stored=STORED, stored_departments=[("01", "Dept Un", "East")])


def _batch(spark, folder, some="true"):
    lines, deliveries, departments = (read_table(spark, folder, n) for n in ("er_feed", "deliveries", "departements_src"))
    return FeedBatch(lines.where(some), deliveries.where(some), departments)


def _contents(version):
    return {name: spark_rows(df) for name, df in version.tables().items()}


def test_sql_text_leaves_the_users_views_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.createDataFrame([("mine",)], "owner string").createOrReplaceTempView("age")
    try:
        assert jobs.query_warehouse_sql(spark, folder, "SELECT tranche_age FROM age WHERE id_age = 0").first()[0] == "tous âges"
        joined = jobs.query_warehouse_sql(spark, folder, "SELECT count(*) FROM urgence_covid f JOIN age USING (id_age)")
        assert joined.first()[0] == jobs.join_age_bands(spark, folder).count()
        assert spark.table("age").first()[0] == "mine"
    finally:
        spark.catalog.dropTempView("age")
