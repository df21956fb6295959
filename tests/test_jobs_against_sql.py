"""Each named job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tarmac.plans import jobs, reference_sql, reports
from tests.conftest import as_bag

JOBS = {
    "airport_directory": reports.airport_directory_job,
    "rekeyed_airports": reports.rekeyed_airports_job,
    "unresolved_differences": reports.unresolved_differences_job,
    "parse_int": jobs.parse_int_job,
    "parse_double": jobs.parse_double_job,
    "empty_to_null": jobs.empty_to_null_job,
    "upper_text": jobs.upper_text_job,
    "province_from_region": jobs.province_from_region_job,
    "null_default": jobs.null_default_job,
    "reject_invalid_id": jobs.reject_invalid_id_job,
    "typed_projection": jobs.typed_projection_job,
    "parse_diagnostics": jobs.parse_diagnostics_job,
    "load_counts": jobs.load_counts_job,
    "normalize_source": jobs.normalize_source_job,
    "match_join": jobs.match_join_job,
    "change_predicate": jobs.change_predicate_job,
    "new_rows_anti_join": jobs.new_rows_anti_join_job,
    "retain_target_only": jobs.retain_target_only_job,
    "merge_cardinality_check": jobs.merge_cardinality_check_job,
    "merge_update": jobs.merge_update_job,
    "merge_insert": jobs.merge_insert_job,
    "surrogate_keys": jobs.surrogate_keys_job,
    "merge_upsert": jobs.merge_upsert_job,
    "audit_columns": jobs.audit_columns_job,
    "merge_counts": jobs.merge_counts_job,
    "changed_attributes": jobs.changed_attributes_job,
    "master_duplicate_keys": jobs.master_duplicate_keys_job,
    "source_duplicate_keys": jobs.source_duplicate_keys_job,
    "staging_refresh": jobs.staging_refresh_job,
    "airport_enrich": jobs.airport_enrich_job,
    "master_publish": jobs.master_publish_job,
    "initial_load": jobs.initial_load_job,
    "run_report": jobs.run_report_job,
    "staging_resume_merge": jobs.staging_resume_merge_job,
    "near_miss_keys": jobs.near_miss_keys_job,
}


def _duck(folder):
    con = duckdb.connect()
    for table in ("airport_feed", "airport_master", "airport_staging"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    result = JOBS[name](spark, folder)
    want = _duck(folder).sql(reference_sql.BY_NAME[name])
    assert result.columns == list(want.columns)
    assert as_bag(result.collect()) == as_bag(want.fetchall())
