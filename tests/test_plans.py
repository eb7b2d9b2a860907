"""Plan shape and partition-independence checks."""

import os
from contextlib import contextmanager

from helpers import spark_rows
from pyspark.sql import functions as F

from carehouse import jobs
from carehouse.operators.keys import assign_surrogate_keys


@contextmanager
def _setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _only_hinted_broadcasts(spark):
    """Tables this small are broadcast by themselves, unless the size limit is off."""
    return _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_report_broadcasts_dimension_and_has_no_python(spark, data_root):
    with _only_hinted_broadcasts(spark):
        text = _formatted(jobs.suspected_share_by_month_region(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_year_filter_reaches_the_scan(spark, data_root):
    df = jobs.filter_year(spark, os.path.join(data_root, "sf0.001"), 2022)
    text = _formatted(df)
    assert "PushedFilters" in text and "date_de_passage" in text.split("PushedFilters")[1].split("\n")[0]


def test_projection_prunes_scan_columns(spark, data_root):
    df = jobs.calendar_parts(spark, os.path.join(data_root, "sf0.001"))
    read_schema = [line for line in _formatted(df).splitlines() if "ReadSchema" in line][0]
    assert "id_passage" not in read_schema and "num_departement" not in read_schema


def test_validation_never_shuffles_raw_lines(spark, data_root):
    with _only_hinted_broadcasts(spark):
        tree = _formatted(jobs.load_validated_batch(spark, os.path.join(data_root, "sf0.001"))).split("\n\n")[0]
    # Departments and age codes are sent to the lines; only counts per delivery are dealt out.
    assert tree.count("BroadcastHashJoin LeftOuter") == 2
    assert tree.count("SortMergeJoin LeftOuter") == 1


def test_keys_do_not_depend_on_partitioning(spark, data_root):
    feed = jobs.clean_feed(spark, os.path.join(data_root, "sf0.001"))
    # Small partitions would be put together, and one partition needs no offsets.
    with _setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        a = assign_surrogate_keys(feed.repartition(3), 100)
        b = assign_surrogate_keys(feed.repartition(11, "dep"), 100)
    assert spark_rows(a) == spark_rows(b)
    ids = [r[0] for r in a.select("id").collect()]
    assert sorted(ids) == list(range(101, 101 + feed.count()))


def test_keys_dense_for_duplicates(spark):
    df = spark.createDataFrame([(1, 1, "x")] * 3 + [(1, 2, "y")], "delivery_id long, line_no int, v string")
    ids = sorted(r[0] for r in assign_surrogate_keys(df).select("id").collect())
    assert ids == [1, 2, 3, 4]


def test_report_suite_equals_separate_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stacked = jobs.report_suite(spark, folder)
    one = stacked.where(F.col("report") == "admission_sex_ratio").select("group_key", "value")
    separate = jobs.admission_sex_ratio(spark, folder).select(
        F.concat_ws(
            "|",
            F.coalesce(F.col("date_de_passage").cast("string"), F.lit("")),
            F.coalesce("nom_region", F.lit("")),
        ).alias("k"),
        "rapport_hospitalisations_h_f",
    )
    assert spark_rows(one) == spark_rows(separate)
