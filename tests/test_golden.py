"""Ten hand-computed lines: load them, then check every report in both modes."""

import datetime as dt
import os

import pytest
from fixtures import GOLDEN_LINES, lines_to_rows, write_inputs

from carehouse import jobs
from carehouse.plans import reports
from carehouse.plans.load import build_warehouse
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.stored import read_table

# (report, group) -> (corrected value, as-written value); None is null.
EXPECTED = {
    "suspected_share_by_month_region": {
        (3, 2022, "East"): (15.0, 0),
        (3, 2023, "East"): (25.0, 0),
        (3, 2023, "Island"): (100.0, 100),
        (4, 2023, "Overseas"): (None, None),
    },
    "suspected_share_by_age_band": {
        (2022, "tous âges"): (15.0, 0),
        (2022, "65-74 ans"): (100 * 10 / 120, 0),
        (2022, "75 ans et plus"): (25.0, 0),
    },
    "suspected_share_women": {
        (2022, "01", "Dept Un"): (7.5, 0),
        (2023, "01", "Dept Un"): (32.0, 0),
        (2023, "2A", "Dept Deux A"): (100.0, 100),
        (2023, "2B", "Dept Deux B"): (None, None),
        (2023, "971", "Dept Outre"): (None, None),
    },
    "suspected_share_men": {
        (2022, "01", "Dept Un"): (20.0, 0),
        (2023, "01", "Dept Un"): (18.0, 0),
        (2023, "2A", "Dept Deux A"): (100.0, 100),
        (2023, "2B", "Dept Deux B"): (None, None),
        (2023, "971", "Dept Outre"): (None, None),
    },
    "admission_sex_ratio": {
        (dt.date(2022, 3, 1), "East"): (3.5, 3),
        (dt.date(2023, 3, 1), "East"): (None, None),
        (dt.date(2023, 3, 1), "Island"): (0.5, 0),
        (dt.date(2023, 4, 2), "Overseas"): (None, None),
    },
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    folder = write_inputs(spark, os.path.join(root, "in"), lines_to_rows(GOLDEN_LINES))
    wh = Warehouse(spark, "golden", os.path.join(root, "wh"))
    wh.import_tables({n: read_table(spark, folder, n) for n in ("departement", "age")})
    counts = {r["table_name"]: r["rows"] for r in build_warehouse(wh, jobs._batch(spark, folder)).collect()}
    return wh, counts


def _as_dict(df):
    rows = [tuple(r) for r in df.collect()]
    return {r[:-1]: r[-1] for r in rows}


def test_load_counts(golden):
    _, counts = golden
    assert counts == {"departement": 4, "age": 7, "passage": 10, "hospitalisation": 10, "urgence_covid": 10}


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("as_written", [False, True])
def test_report_values(golden, name, as_written):
    wh, _ = golden
    got = _as_dict(reports.run_report(name, wh.tables(), as_written))
    want = {k: v[1 if as_written else 0] for k, v in EXPECTED[name].items()}
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value, abs=1e-4), key
            if as_written:
                assert isinstance(got[key], int)


def test_senior_share_modes(golden):
    wh, _ = golden
    corrected = _as_dict(reports.run_report("suspected_share_seniors", wh.tables()))
    written = _as_dict(reports.run_report("suspected_share_seniors", wh.tables(), True))
    assert corrected == {(2023,): pytest.approx(25.0)}
    assert written == {(2022,): 0, (2023,): 0}
