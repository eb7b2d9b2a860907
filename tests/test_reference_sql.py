"""Every job equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from helpers import duck_rows, spark_rows

from carehouse import jobs
from carehouse.operators import clean_sql, quality_sql, repair_sql, revisions_sql, star_sql, validate_sql
from carehouse.plans import load_sql, reports_sql, surveillance_sql
from carehouse.sources import scans_sql

CASES = [
    (jobs.scan_visits_csv, scans_sql.FEED_LINES_SQL),
    (jobs.check_feed_header, scans_sql.INCOMPLETE_HEADERS_SQL),
    (jobs.scan_age_bands_csv, scans_sql.AGE_BANDS_AS_STORED_SQL),
    (jobs.scan_departments_json, scans_sql.DEPARTMENTS_AS_STORED_SQL),
    (jobs.drop_act_columns, clean_sql.KEPT_FEED_COLUMNS_SQL),
    (jobs.fill_missing_counts, clean_sql.FILLED_COUNTS_SQL),
    (jobs.cast_counts, clean_sql.INTEGER_COUNTS_SQL),
    (jobs.parse_visit_date, clean_sql.PARSED_VISIT_DATES_SQL),
    (jobs.rename_department_columns, clean_sql.RENAMED_DEPARTMENTS_SQL),
    (jobs.conform_keys, clean_sql.CONFORMED_KEYS_SQL),
    (jobs.clean_feed, clean_sql.CLEAN_FEED_SQL),
    (jobs.clean_departments, clean_sql.CLEAN_DEPARTMENTS_SQL),
    (jobs.filter_year, star_sql.FACTS_OF_2022_SQL),
    (jobs.filter_year_and_bands, star_sql.SENIOR_FACTS_OF_2023_SQL),
    (jobs.filter_year_and_bands_as_written, star_sql.SENIOR_FACTS_AS_WRITTEN_SQL),
    (jobs.warehouse_create_reset, load_sql.TABLE_ROWS_CREATE_RESET_SQL),
    (jobs.seed_age_dimension, load_sql.AGE_AFTER_SEED_SQL),
    (jobs.load_departments_if_absent, load_sql.DEPARTMENTS_AFTER_LOAD_SQL),
    (jobs.assign_surrogate_keys, load_sql.KEYED_LINES_SQL),
    (jobs.load_visit_measures, load_sql.APPENDED_VISIT_ROWS_SQL),
    (jobs.load_admission_measures, load_sql.APPENDED_ADMISSION_ROWS_SQL),
    (jobs.load_fact, load_sql.APPENDED_FACT_ROWS_SQL),
    (jobs.load_validated_batch, validate_sql.DELIVERY_DECISIONS_SQL),
    (jobs.quarantine_bad_feed_rows, validate_sql.QUARANTINED_LINES_SQL),
    (jobs.build_warehouse, load_sql.TABLE_ROWS_AFTER_BUILD_SQL),
    (jobs.append_feed_batch, load_sql.TABLE_ROWS_AFTER_APPEND_SQL),
    (jobs.withdraw_resent_files, load_sql.WITHDRAWN_DELIVERIES_SQL),
    (jobs.refresh_reports, reports_sql.REPORTS_AFTER_APPEND_SQL),
    (jobs.find_epidemic_waves, surveillance_sql.EPIDEMIC_WAVES_SQL),
    (jobs.find_reporting_gaps, surveillance_sql.REPORTING_GAPS_SQL),
    (jobs.nowcast_recent_visits, surveillance_sql.RECENT_VISITS_ESTIMATE_SQL),
    (jobs.upsert_feed_revisions, revisions_sql.LATEST_REVISIONS_SQL),
    (jobs.feed_revision_history, revisions_sql.REVISION_HISTORY_SQL),
    (jobs.current_state_reports, reports_sql.CURRENT_STATE_REPORTS_SQL),
    (jobs.repair_warehouse, repair_sql.REPAIRED_ROWS_SQL),
    (jobs.suspected_share_by_week_region, reports_sql.WEEKLY_REGIONAL_SHARE_SQL),
    (jobs.reconcile_loaded_totals, load_sql.LOADED_TOTALS_SQL),
    (jobs.check_primary_keys, quality_sql.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.check_not_null, quality_sql.NOT_NULL_VIOLATIONS_SQL),
    (jobs.check_foreign_keys, quality_sql.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.check_value_domains, quality_sql.DOMAIN_VIOLATIONS_SQL),
    (jobs.check_feed_band_totals, quality_sql.BAND_TOTAL_MISMATCHES_SQL),
    (jobs.find_orphan_measures, quality_sql.ORPHAN_MEASURES_SQL),
    (jobs.find_resent_files, quality_sql.RESENT_FILES_SQL),
    (jobs.join_visit_measures, star_sql.FACTS_WITH_VISITS_SQL),
    (jobs.join_admission_measures, star_sql.FACTS_WITH_ADMISSIONS_SQL),
    (jobs.join_departments, star_sql.FACTS_WITH_DEPARTMENTS_SQL),
    (jobs.join_age_bands, star_sql.FACTS_WITH_AGE_BANDS_SQL),
    (jobs.star_join_wide, star_sql.WIDE_STAR_SQL),
    (jobs.star_join_bucketed, star_sql.WIDE_STAR_SQL),
    (jobs.grouped_sums, star_sql.VISITS_BY_YEAR_AND_AGE_SQL),
    (jobs.calendar_parts, star_sql.CALENDAR_PARTS_SQL),
    (jobs.admission_ratio_per_row, star_sql.ADMISSION_RATIO_PER_ROW_SQL),
    (jobs.admission_ratio_per_row_as_written, star_sql.ADMISSION_RATIO_PER_ROW_AS_WRITTEN_SQL),
    (jobs.visit_percentage_per_row, star_sql.VISIT_PERCENTAGE_PER_ROW_SQL),
    (jobs.visit_percentage_per_row_as_written, star_sql.VISIT_PERCENTAGE_PER_ROW_AS_WRITTEN_SQL),
    (jobs.suspected_share_by_month_region, reports_sql.MONTHLY_REGIONAL_SHARE_SQL),
    (jobs.suspected_share_by_month_region_as_written, reports_sql.MONTHLY_REGIONAL_SHARE_AS_WRITTEN_SQL),
    (jobs.suspected_share_by_age_band, reports_sql.AGE_BAND_SHARE_SQL),
    (jobs.suspected_share_by_age_band_as_written, reports_sql.AGE_BAND_SHARE_AS_WRITTEN_SQL),
    (jobs.suspected_share_seniors, reports_sql.SENIOR_SHARE_SQL),
    (jobs.suspected_share_seniors_as_written, reports_sql.SENIOR_SHARE_AS_WRITTEN_SQL),
    (jobs.suspected_share_women, reports_sql.WOMEN_SHARE_SQL),
    (jobs.suspected_share_women_as_written, reports_sql.WOMEN_SHARE_AS_WRITTEN_SQL),
    (jobs.suspected_share_men, reports_sql.MEN_SHARE_SQL),
    (jobs.suspected_share_men_as_written, reports_sql.MEN_SHARE_AS_WRITTEN_SQL),
    (jobs.admission_sex_ratio, reports_sql.ADMISSION_RATIO_SQL),
    (jobs.admission_sex_ratio_as_written, reports_sql.ADMISSION_RATIO_AS_WRITTEN_SQL),
    (jobs.suspected_share_by_month_region_from_feed, reports_sql.MONTHLY_REGIONAL_SHARE_FROM_FEED_SQL),
    (jobs.report_suite, reports_sql.STACKED_REPORTS_SQL),
    (jobs.report_suite_as_written, reports_sql.STACKED_REPORTS_AS_WRITTEN_SQL),
    (jobs.export_report, reports_sql.MONTHLY_REGIONAL_SHARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert spark_rows(job(spark, path)) == duck_rows(path, sql)


def test_from_feed_share_equals_share_over_built_warehouse(spark, data_root, scratch):
    """The feed-only report equals the stored report over the warehouse a load writes."""
    from carehouse.plans import reports
    from carehouse.plans.load import build_warehouse
    from carehouse.plans.warehouse import Warehouse
    from carehouse.sources.stored import read_table

    folder = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, "from_feed_check", os.path.join(scratch, "wh"))
    wh.import_tables({n: read_table(spark, folder, n) for n in ("departement", "age")})
    build_warehouse(wh, jobs._batch(spark, folder))
    stored = reports.run_report("suspected_share_by_month_region", wh.tables())
    direct = jobs.suspected_share_by_month_region_from_feed(spark, folder)
    assert spark_rows(stored) == spark_rows(direct)
