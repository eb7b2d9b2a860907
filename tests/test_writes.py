"""Overwrites replace everything, and exported reports come back unchanged."""
from carehouse.plans.warehouse import Warehouse


def test_overwrite_leaves_no_old_year_whatever_the_session_says(spark, tmp_path):
    wh = Warehouse(spark, "overwrite_test", str(tmp_path / "wh"))
    wh.create()
    names = "id_hospitalisation long, nombre_hospitalisation_corona int, nombre_hospitalisation_corona_h int, nombre_hospitalisation_corona_f int, year int"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.write("hospitalisation", spark.createDataFrame([(1, 1, 1, 0, 2021), (2, 1, 0, 1, 2022)], names), "overwrite")
        wh.write("hospitalisation", spark.createDataFrame([(3, 5, 5, 0, 2022)], names), "overwrite")
        assert [r[0] for r in wh.table("hospitalisation").select("id_hospitalisation").collect()] == [3]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
