"""Dirty and edge inputs: each case changes the golden lines in one way."""

import datetime as dt
import os
import uuid

import pytest
from fixtures import FULL_HEADER, GOLDEN_LINES, lines_to_rows, write_inputs

from carehouse import jobs
from carehouse.functions.parsing import pad_code, parse_date, parse_int32
from carehouse.plans import reports
from carehouse.plans.load import append_feed_batch, build_warehouse
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.stored import read_table


def _load(spark, root, lines, mode="overwrite", times=1, deliveries=None):
    folder = write_inputs(spark, os.path.join(root, "in"), lines_to_rows(lines), deliveries=deliveries)
    wh = Warehouse(spark, "edge_" + uuid.uuid4().hex[:8], os.path.join(root, "wh"))
    wh.import_tables({n: read_table(spark, folder, n) for n in ("departement", "age")})
    for _ in range(times):
        if mode == "overwrite":
            build_warehouse(wh, jobs._batch(spark, folder))
        else:
            append_feed_batch(wh, jobs._batch(spark, folder))
    return wh, folder


def _decisions(spark, folder):
    return {r["delivery_id"]: r for r in jobs.load_validated_batch(spark, folder).collect()}


def _replace(line_no, new):
    lines = list(GOLDEN_LINES)
    lines[line_no] = new
    return lines


@pytest.mark.parametrize(
    "text,expected",
    [(" 7", 7), ("-3", -3), ("+4", 4), ("007", 7), ("abc", None), ("12.0", None), ("1,5", None),
     ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("", None)],
)
def test_parse_int32(spark, text, expected):
    from pyspark.sql import functions as F

    assert spark.range(1).select(parse_int32(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2022-03-01", dt.date(2022, 3, 1)), ("01/03/2022", dt.date(2022, 3, 1)), ("31/02/2022", None),
     ("2022-13-01", None), ("2022-02-29", None), ("29/02/2024", dt.date(2024, 2, 29)),
     ("2022-3-1", None), (" 2022-03-01", None), ("NA", None), ("20220301", None)],
)
def test_parse_date(spark, text, expected):
    from pyspark.sql import functions as F

    assert spark.range(1).select(parse_date(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected", [("5", "05"), ("05", "05"), ("971", "971"), ("4a", "4a"), ("2A", "2A"), ("NA", None), ("00", "00")]
)
def test_pad_code(spark, text, expected):
    from pyspark.sql import functions as F

    assert spark.range(1).select(pad_code(F.lit(text))).first()[0] == expected


def test_short_code_and_day_first_date_load(spark, tmp_path):
    lines = _replace(0, "1;01/03/2022;0;30;200;9;24;6;120;80;7;2")
    wh, _ = _load(spark, str(tmp_path), lines)
    fact = wh.table("urgence_covid")
    assert fact.where("num_departement = '01' AND date_de_passage = DATE'2022-03-01'").count() == 3


@pytest.mark.parametrize(
    "bad_line",
    [
        "01;31/02/2022;0;30;200;9;24;6;120;80;7;2",  # impossible date
        "01;2022-03-01;0;abc;200;9;24;6;120;80;7;2",  # not an integer
        "01;2022-03-01;0;12.0;200;9;24;6;120;80;7;2",
        "01;2022-03-01;0;3000000000;200;9;24;6;120;80;7;2",  # over 32 bits
        "975;2022-03-01;0;30;200;9;24;6;120;80;7;2",  # unknown department
        "01;2022-03-01;9;30;200;9;24;6;120;80;7;2",  # unknown age code
        ";2022-03-01;0;30;200;9;24;6;120;80;7;2",  # blank key
    ],
)
def test_bad_line_rejects_delivery_and_writes_nothing(spark, tmp_path, bad_line):
    wh, folder = _load(spark, str(tmp_path), _replace(0, bad_line))
    decision = _decisions(spark, folder)[1]
    assert decision["accepted"] is False and decision["bad_lines"] == 1 and decision["lines"] == 10
    assert wh.row_counts()["urgence_covid"] == 0
    assert wh.row_counts()["passage"] == 0


def test_missing_tokens_and_negatives_load(spark, tmp_path):
    lines = _replace(0, "01;2022-03-01;0;NA;200;-3;24;6;120;80;7;2")
    wh, folder = _load(spark, str(tmp_path), lines)
    assert _decisions(spark, folder)[1]["accepted"] is True
    row = wh.table("passage").join(
        wh.table("urgence_covid").where("id_age = 0 AND date_de_passage = DATE'2022-03-01'"),
        "id_passage",
    ).first()
    assert row["nombre_passage_corona"] == 0
    adm = wh.table("hospitalisation").where(f"id_hospitalisation = {row['id_passage']}").first()
    assert adm["nombre_hospitalisation_corona"] == -3


def test_header_missing_column_rejects_delivery(spark, tmp_path):
    header = FULL_HEADER.replace(";nbre_acte_tot;", ";")
    deliveries = [(1, "feed-1.csv", dt.datetime(2023, 5, 2), "\ufeff" + header)]
    wh, folder = _load(spark, str(tmp_path), GOLDEN_LINES, deliveries=deliveries)
    decision = _decisions(spark, folder)[1]
    assert decision["header_ok"] is False and decision["accepted"] is False
    assert [r["missing_columns"] for r in jobs.check_feed_header(spark, folder).collect()] == [["nbre_acte_tot"]]
    assert jobs.scan_visits_csv(spark, folder).count() == 0


def test_reordered_header_with_extra_column_is_accepted(spark, tmp_path):
    names = FULL_HEADER.split(";")
    header = ";".join(reversed(names)) + ";commentaire_source"
    deliveries = [(1, "feed-1.csv", dt.datetime(2023, 5, 2), "\ufeff" + header)]
    _, folder = _load(spark, str(tmp_path), GOLDEN_LINES, deliveries=deliveries)
    assert _decisions(spark, folder)[1]["accepted"] is True


def test_repeated_line_loads_twice_with_distinct_ids(spark, tmp_path):
    lines = GOLDEN_LINES + [GOLDEN_LINES[0]]
    wh, _ = _load(spark, str(tmp_path), lines)
    ids = [r[0] for r in wh.table("urgence_covid").select("id_urgence_covid").collect()]
    assert len(ids) == 11 and len(set(ids)) == 11 and sorted(ids) == list(range(1, 12))


def test_overwrite_twice_and_append_twice(spark, tmp_path):
    over, _ = _load(spark, str(tmp_path / "o"), GOLDEN_LINES, times=2)
    appended, _ = _load(spark, str(tmp_path / "a"), GOLDEN_LINES, mode="append", times=2)
    assert over.row_counts()["urgence_covid"] == 10
    assert appended.row_counts()["urgence_covid"] == 20
    ids = [r[0] for r in appended.table("passage").select("id_passage").collect()]
    assert sorted(ids) == list(range(1, 21))
    for name in reports.REPORTS:
        a = sorted(map(tuple, reports.run_report(name, over.tables()).collect()), key=str)
        b = sorted(map(tuple, reports.run_report(name, appended.tables()).collect()), key=str)
        assert a == b, name


def test_header_only_feed_loads_dimensions_and_empty_reports(spark, tmp_path):
    wh, _ = _load(spark, str(tmp_path), [])
    counts = wh.row_counts()
    assert counts["departement"] == 4 and counts["age"] == 7 and counts["urgence_covid"] == 0
    for name in reports.REPORTS:
        assert reports.run_report(name, wh.tables()).count() == 0


def test_department_conflicts(spark, tmp_path):
    # Made-up names: the same padded code twice, and one code already stored.
    departments = [("5", "First", "R1"), ("05", "Second", "R2"), ("01", "Incoming", "R3")]
    folder = write_inputs(
        spark, str(tmp_path / "in"), lines_to_rows([]), departments=departments,
        stored_departments=[("01", "Stored", "R0")],
    )
    got = {r[0]: tuple(r) for r in jobs.load_departments_if_absent(spark, folder).collect()}
    assert got == {"01": ("01", "Stored", "R0"), "05": ("05", "First", "R1")}
