"""Ready-to-run jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the landed inputs as Parquet
tables (``<folder>/<table>.parquet``): the raw feed lines ``er_feed``, the delivery
manifest ``deliveries``, the raw lookups ``departements_src`` and ``age_codes_src``,
and the stored warehouse ``departement``, ``age``, ``passage``, ``hospitalisation``
and ``urgence_covid``. Inputs are only read. Jobs that write (loads, exports,
quarantine) write to a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.functions.ratios import safe_percentage, safe_ratio
from carehouse.operators import clean, quality, star
from carehouse.operators.aggregate import grouped_sums as _grouped_sums, visit_rows
from carehouse.operators.headers import check_feed_header as _check_feed_header
from carehouse.operators.revisions import (
    merge_observations,
    merge_revisions,
    revision_candidates,
    revision_history,
)
from carehouse.operators.validate import (
    accepted_lines,
    delivery_decisions,
    known_departments,
    quarantine_lines,
)
from carehouse.plans import reports, surveillance
from carehouse.plans.check_load import check_appended_rows as _check_appended_rows
from carehouse.plans.load import (
    FeedBatch,
    append_feed_batch as _append_feed_batch,
    build_warehouse as _build_warehouse,
    load_feed,
    prepare_load,
    reconcile_loaded_totals as _reconcile,
    write_keyed,
)
from carehouse.plans.published import PublishedWarehouse
from carehouse.plans.repair import repair_warehouse as _repair
from carehouse.plans.resume import resume_load
from carehouse.plans.standing import add_sums, standing_reports, start_sums
from carehouse.plans.state import StoredState
from carehouse.plans.suite import (
    current_reports,
    export_report as _export,
    read_export,
    report_suite as _suite,
    write_reports,
)
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.withdraw import record_deliveries, withdraw_resent_files as _withdraw
from carehouse.session import configure, stage, work_dir
from carehouse.sources.feed import feed_lines
from carehouse.sources.lookups import scan_age_bands, scan_departments
from carehouse.sources.stored import read_table, read_warehouse, table_path
from carehouse.schemas import LARGE_TABLES, WAREHOUSE_TABLES


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _batch(spark: SparkSession, folder: str) -> FeedBatch:
    return FeedBatch(
        lines=_t(spark, folder, "er_feed"),
        deliveries=_t(spark, folder, "deliveries"),
        departements_src=_t(spark, folder, "departements_src"),
    )


def new_warehouse(spark: SparkSession, purpose: str, buckets: int | None = None) -> Warehouse:
    """An empty warehouse database in a fresh folder under the shared checkpoint folder."""
    configure(spark)
    location = work_dir(spark, purpose)
    name = f"carehouse_{purpose}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, location, buckets)


def published_from_stored(spark: SparkSession, folder: str, purpose: str, names=WAREHOUSE_TABLES) -> PublishedWarehouse:
    """A new published warehouse over the stored tables ``names``, which are not copied."""
    configure(spark)
    wh = PublishedWarehouse(spark, work_dir(spark, purpose))
    wh.adopt({n: table_path(folder, n) for n in names})
    return wh


def warehouse_from_stored(spark: SparkSession, folder: str, purpose: str, names=WAREHOUSE_TABLES) -> Warehouse:
    """A new warehouse holding copies of the stored tables ``names`` from ``folder``."""
    wh = new_warehouse(spark, purpose)
    wh.import_tables({n: _t(spark, folder, n) for n in names})
    return wh


# -- sources ------------------------------------------------------------------------


def scan_visits_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines bound by header name; deliveries with incomplete headers left out."""
    return feed_lines(_t(spark, folder, "er_feed"), _t(spark, folder, "deliveries"))


def check_feed_header(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose header lacks a required feed column, naming what it lacks."""
    return _check_feed_header(_t(spark, folder, "deliveries"))


def scan_age_bands_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The landed age-band file as text, unchanged."""
    return scan_age_bands(_t(spark, folder, "age_codes_src"))


def scan_departments_json(spark: SparkSession, folder: str) -> DataFrame:
    """The landed department lookup as text, in source order."""
    return scan_departments(_t(spark, folder, "departements_src"))


DEFAULT_WAREHOUSE_SQL = """
SELECT d.nom_region, year(f.date_de_passage) AS year,
       count(*) AS facts, sum(p.nombre_passage_total) AS visits
FROM urgence_covid f
JOIN passage p ON p.id_passage = f.id_passage
JOIN departement d ON d.num_departement = f.num_departement
GROUP BY d.nom_region, year(f.date_de_passage)
"""


def query_warehouse_sql(spark: SparkSession, folder: str, text: str = DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    """Run SQL text over the stored warehouse tables, known by their names.

    The names are views of a session of their own, so the caller's views stay as they are.
    """
    own = configure(spark.newSession())
    for name, df in read_warehouse(own, folder).items():
        df.createOrReplaceTempView(name)
    return own.sql(text)


# -- cleaning -----------------------------------------------------------------------


def drop_act_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_act_columns(_t(spark, folder, "er_feed"))


def fill_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_missing_counts(_t(spark, folder, "er_feed"))


def cast_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cast_counts(_t(spark, folder, "er_feed"))


def parse_visit_date(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_visit_date(_t(spark, folder, "er_feed"))


def conform_keys(spark: SparkSession, folder: str) -> DataFrame:
    return clean.conform_keys(_t(spark, folder, "er_feed"))


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_feed(_t(spark, folder, "er_feed"))


def rename_department_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.rename_department_columns(_t(spark, folder, "departements_src"))


def clean_departments(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_departments(_t(spark, folder, "departements_src"))


# -- filters, joins, scalar functions -------------------------------------------------


def filter_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return star.filter_year(_t(spark, folder, "urgence_covid"), year)


def filter_year_and_bands(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return star.filter_year_and_bands(_t(spark, folder, "urgence_covid"), _t(spark, folder, "age"), year)


def filter_year_and_bands_as_written(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    return star.filter_year_and_bands(
        _t(spark, folder, "urgence_covid"), _t(spark, folder, "age"), year, as_written=True
    )


def join_visit_measures(spark: SparkSession, folder: str) -> DataFrame:
    return star.join_visit_measures(_t(spark, folder, "urgence_covid"), _t(spark, folder, "passage"))


def join_admission_measures(spark: SparkSession, folder: str) -> DataFrame:
    return star.join_admission_measures(
        _t(spark, folder, "urgence_covid"), _t(spark, folder, "hospitalisation")
    )


def join_departments(spark: SparkSession, folder: str) -> DataFrame:
    return star.join_departments(_t(spark, folder, "urgence_covid"), _t(spark, folder, "departement"))


def join_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return star.join_age_bands(_t(spark, folder, "urgence_covid"), _t(spark, folder, "age"))


def star_join_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = read_warehouse(spark, folder)
    return star.star_join_wide(
        t["urgence_covid"], t["passage"], t["hospitalisation"], t["departement"], t["age"]
    )


# Rows of the fact table that one task sorts and joins in memory, with their measures.
BUCKET_ROWS = 1_000_000


def bucket_count(facts: int) -> int:
    """How many buckets a warehouse with so many facts takes: 8, or as many as keep a bucket small."""
    return max(8, -(-facts // BUCKET_ROWS))


def star_join_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the warehouse in buckets by measure id; its wide star join, which then shuffles nothing."""
    facts = _t(spark, folder, "urgence_covid").count()
    wh = new_warehouse(spark, "bucketed", buckets=bucket_count(facts))
    wh.import_tables(read_warehouse(spark, folder))
    t = wh.tables()
    return star.star_join_bucketed(
        t["urgence_covid"], t["passage"], t["hospitalisation"], t["departement"], t["age"]
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return star.calendar_parts(_t(spark, folder, "urgence_covid"))


def grouped_sums(spark: SparkSession, folder: str) -> DataFrame:
    return _grouped_sums(_t(spark, folder, "urgence_covid"), _t(spark, folder, "passage"))


def _admission_ratio(spark: SparkSession, folder: str, as_written: bool) -> DataFrame:
    h = _t(spark, folder, "hospitalisation")
    return h.select(
        "id_hospitalisation",
        safe_ratio("nombre_hospitalisation_corona_h", "nombre_hospitalisation_corona_f", as_written).alias(
            "ratio"
        ),
    )


def admission_ratio_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Men's over women's admissions per stored admission row."""
    return _admission_ratio(spark, folder, False)


def admission_ratio_per_row_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _admission_ratio(spark, folder, True)


def _visit_percentage(spark: SparkSession, folder: str, as_written: bool) -> DataFrame:
    p = _t(spark, folder, "passage")
    return p.select(
        "id_passage",
        safe_percentage("nombre_passage_corona", "nombre_passage_total", as_written).alias("pct"),
    )


def visit_percentage_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected visits as a percentage of all visits per stored visit row."""
    return _visit_percentage(spark, folder, False)


def visit_percentage_per_row_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _visit_percentage(spark, folder, True)


# -- reports -------------------------------------------------------------------------


def _report(name: str, as_written: bool):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return reports.run_report(name, read_warehouse(spark, folder), as_written)

    job.__name__ = name + ("_as_written" if as_written else "")
    job.__doc__ = f"The {name} report{' as the original SQL computed it' if as_written else ''}."
    return job


suspected_share_by_month_region = _report("suspected_share_by_month_region", False)
suspected_share_by_month_region_as_written = _report("suspected_share_by_month_region", True)
suspected_share_by_age_band = _report("suspected_share_by_age_band", False)
suspected_share_by_age_band_as_written = _report("suspected_share_by_age_band", True)
suspected_share_seniors = _report("suspected_share_seniors", False)
suspected_share_seniors_as_written = _report("suspected_share_seniors", True)
suspected_share_women = _report("suspected_share_women", False)
suspected_share_women_as_written = _report("suspected_share_women", True)
suspected_share_men = _report("suspected_share_men", False)
suspected_share_men_as_written = _report("suspected_share_men", True)
admission_sex_ratio = _report("admission_sex_ratio", False)
admission_sex_ratio_as_written = _report("admission_sex_ratio", True)


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All six reports over the stored warehouse, each written to its own folder, stacked."""
    configure(spark)
    return _suite(read_warehouse(spark, folder), work_dir(spark, "report_suite"))


def report_suite_as_written(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return _suite(read_warehouse(spark, folder), work_dir(spark, "report_suite_as_written"), as_written=True)


def suspected_share_by_week_region(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected visits as a share of all visits, per ISO week and region."""
    visits = visit_rows(_t(spark, folder, "urgence_covid"), _t(spark, folder, "passage"))
    return reports.suspected_share_by_week_region(visits, _t(spark, folder, "departement"))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly regional share written as CSV files and read back."""
    configure(spark)
    df = reports.run_report("suspected_share_by_month_region", read_warehouse(spark, folder))
    path = work_dir(spark, "export_report")
    _export(df, path, "csv")
    return read_export(spark, path, df.schema, "csv")


def suspected_share_by_month_region_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly regional share straight from accepted feed lines, without a warehouse.

    Lines of accepted deliveries are summed per (visit date, department, age code),
    the grain the report's roll-up needs, then rolled up like the stored report.
    """
    configure(spark)
    batch = _batch(spark, folder)
    known = known_departments(_t(spark, folder, "departement"), batch.departements_src)
    decisions = delivery_decisions(batch.lines, batch.deliveries, known, _t(spark, folder, "age"))
    lines = clean.clean_feed(accepted_lines(batch.lines, stage(decisions, "delivery_decisions")))
    visits = lines.select(
        "date_de_passage",
        F.col("dep").alias("num_departement"),
        F.col("sursaud_cl_age_corona").alias("id_age"),
        F.col("nbre_pass_corona").alias("nombre_passage_corona"),
        F.col("nbre_pass_tot").alias("nombre_passage_total"),
    )
    departments = known_departments_named(_t(spark, folder, "departement"), batch.departements_src)
    return reports.suspected_share_by_month_region(visits, departments)


def known_departments_named(departement: DataFrame, departements_src: DataFrame) -> DataFrame:
    """Stored departments plus the lookup's new codes, with names (stored rows win)."""
    incoming = clean.clean_departments(departements_src)
    added = incoming.join(departement.select("num_departement"), "num_departement", "left_anti")
    return departement.select("num_departement", "nom_departement", "nom_region").unionByName(added)


# -- checks --------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(read_warehouse(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(
        _t(spark, folder, "er_feed"), _t(spark, folder, "departements_src"), _t(spark, folder, "age")
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(read_warehouse(spark, folder))


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_value_domains(_t(spark, folder, "er_feed"), _t(spark, folder, "departements_src"))


def check_feed_band_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_feed_band_totals(clean.clean_feed(_t(spark, folder, "er_feed")))


def find_orphan_measures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.find_orphan_measures(
        _t(spark, folder, "passage"), _t(spark, folder, "hospitalisation"), _t(spark, folder, "urgence_covid")
    )


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.find_resent_files(_t(spark, folder, "deliveries"))


def load_validated_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines, bad lines, header check and whether it loads."""
    batch = _batch(spark, folder)
    known = known_departments(_t(spark, folder, "departement"), batch.departements_src)
    return delivery_decisions(batch.lines, batch.deliveries, known, _t(spark, folder, "age"))


def quarantine_bad_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule a raw line breaks, written to a quarantine table and read back."""
    configure(spark)
    batch = _batch(spark, folder)
    known = known_departments(_t(spark, folder, "departement"), batch.departements_src)
    found = quarantine_lines(batch.lines, known, _t(spark, folder, "age"))
    path = work_dir(spark, "quarantine")
    found.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- warehouse management and loads --------------------------------------------------


def warehouse_create_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Create-if-absent over stored tables, reset, create again; row counts after each."""
    wh = warehouse_from_stored(spark, folder, "create_reset")
    wh.create()
    after_create = wh.row_counts()
    wh.reset()
    wh.create()
    after_reset = wh.row_counts()
    return spark.createDataFrame(
        [(n, after_create[n], after_reset[n]) for n in WAREHOUSE_TABLES],
        "table_name string, rows_after_create bigint, rows_after_reset bigint",
    )


def seed_age_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The age table after inserting the seed rows whose id is absent."""
    wh = warehouse_from_stored(spark, folder, "seed_age", ["age"])
    wh.seed_age()
    return wh.table("age")


def load_departments_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The department table after adding the lookup's new codes; stored rows win."""
    wh = warehouse_from_stored(spark, folder, "departments", ["departement"])
    wh.add_departments(clean.clean_departments(_t(spark, folder, "departements_src")))
    return wh.table("departement")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all accepted deliveries, replacing facts and measures, and publish all tables at once."""
    with published_from_stored(spark, folder, "build", ["departement", "age"]).load() as load:
        return _build_warehouse(load, _batch(spark, folder))


def append_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted deliveries after the stored warehouse rows, continuing its ids."""
    with published_from_stored(spark, folder, "append").load() as load:
        return _append_feed_batch(load, _batch(spark, folder))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clean lines numbered after the largest stored id."""
    load = published_from_stored(spark, folder, "keys").load()
    return prepare_load(load, _batch(spark, folder), "append").keyed


def _appended(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """Append the feed's rows to the stored ``tables``, in this order; the rows that the last one gained."""
    with published_from_stored(spark, folder, f"load_{tables[-1]}").load() as load:
        write_keyed(load, prepare_load(load, _batch(spark, folder), "append").keyed, "append", tables)
    return load.new_rows(tables[-1])


def load_visit_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that an append added to the stored visit measures."""
    return _appended(spark, folder, "passage")


def load_admission_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that an append added to the stored admission measures."""
    return _appended(spark, folder, "hospitalisation")


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that an append added to the stored facts, after their measures."""
    return _appended(spark, folder, *LARGE_TABLES)


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The six reports after an append, brought up to date from stored sums; each written to its own folder."""
    wh = published_from_stored(spark, folder, "refresh")
    with wh.load() as load:
        start_sums(load)
    with wh.load() as load:
        load_feed(load, _batch(spark, folder), "append")
        add_sums(load)
    return write_reports(standing_reports(wh.current()), work_dir(spark, "refreshed_reports"))


def check_appended_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed to the stored warehouse, if the new rows break no key or reference; what was found."""
    load = published_from_stored(spark, folder, "checked").load()
    load_feed(load, _batch(spark, folder), "append")
    found = stage(_check_appended_rows(load), "appended-row-checks")
    if found.where("violations > 0").isEmpty():
        load.commit()
    return found


def withdraw_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then take back each delivery whose file was sent again later."""
    batch = _batch(spark, folder)
    wh = published_from_stored(spark, folder, "withdraw", ["departement", "age"])
    with wh.load() as load:
        record_deliveries(load, load_feed(load, batch, "overwrite"), batch.deliveries, "overwrite")
    with wh.load() as load:
        return _withdraw(load)


def find_epidemic_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's spells of days with a high share of suspected visits."""
    visits = visit_rows(_t(spark, folder, "urgence_covid"), _t(spark, folder, "passage"))
    return surveillance.find_epidemic_waves(visits, _t(spark, folder, "departement"))


def find_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The spells of days for which a department never reported."""
    departments = known_departments_named(_t(spark, folder, "departement"), _t(spark, folder, "departements_src"))
    return surveillance.find_reporting_gaps(_accepted(spark, folder)[0], departments)


def nowcast_recent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """How many visits each region's newest days will show once late lines are in."""
    lines, accepted = _accepted(spark, folder)
    departments = known_departments_named(_t(spark, folder, "departement"), _t(spark, folder, "departements_src"))
    observations = merge_observations(None, revision_candidates(lines, accepted))
    return surveillance.nowcast_recent_visits(observations, accepted, departments)


def reconcile_loaded_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then compare each count's total in accepted lines and tables."""
    wh = warehouse_from_stored(spark, folder, "reconcile", ["departement", "age"])
    result = prepare_load(wh, _batch(spark, folder), "overwrite")
    write_keyed(wh, result.keyed, "overwrite")
    return _reconcile(wh, result.lines)


def _accepted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Clean lines of accepted deliveries, and the manifest rows of those deliveries."""
    configure(spark)
    batch = _batch(spark, folder)
    known = known_departments(_t(spark, folder, "departement"), batch.departements_src)
    decisions = delivery_decisions(batch.lines, batch.deliveries, known, _t(spark, folder, "age"))
    decisions = stage(decisions, "delivery_decisions")
    accepted = batch.deliveries.join(decisions.where("accepted").select("delivery_id"), "delivery_id", "left_semi")
    return clean.clean_feed(accepted_lines(batch.lines, decisions)), accepted


def upsert_feed_revisions(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """One current row per (dep, day, age code) from accepted deliveries, merged into a state table.

    ``state_dir`` holds the table that earlier runs merged into; without it a new one starts.
    """
    lines, accepted = _accepted(spark, folder)
    state = StoredState(spark, state_dir or work_dir(spark, "current_state"))
    merge = partial(merge_revisions, deliveries=accepted)
    return state.merge(merge, revision_candidates(lines, accepted)).drop("published_at")


def feed_revision_history(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every revision of each (dep, day, age code) with the time it was valid.

    ``state_dir`` holds what earlier runs merged, as for ``upsert_feed_revisions``.
    """
    state = StoredState(spark, state_dir or work_dir(spark, "observations"))
    return revision_history(state.merge(merge_observations, revision_candidates(*_accepted(spark, folder))))


def current_state_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All six reports over the current revision of each key, each written to its own folder."""
    state = upsert_feed_revisions(spark, folder)
    departments = known_departments_named(_t(spark, folder, "departement"), _t(spark, folder, "departements_src"))
    current = current_reports(state, departments, _t(spark, folder, "age"))
    return write_reports(current, work_dir(spark, "current_reports"))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept, dropped as copies and set aside, per table of a repaired copy of the warehouse."""
    configure(spark)
    return _repair(read_warehouse(spark, folder), work_dir(spark, "repaired"))


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the load that the stored log shows as stopped; what became of each delivery."""
    wh = warehouse_from_stored(spark, folder, "resume")
    log = StoredState(spark, work_dir(spark, "load_log"))
    log.replace(_t(spark, folder, "load_log"))
    return resume_load(wh, _batch(spark, folder), log)
