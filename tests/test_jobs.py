"""Tests for the shop jobs, using reference SQL where possible and invariants otherwise."""

import pytest

from tableferry.jobs import (
    audits,
    incremental,
    planning,
    recovery,
    shop,
    single_loads,
    structure,
    write_modes,
)
from tests.helpers import assert_matches_sql, bag, fetch_sql_rows

JOBS_WITH_SQL = [
    (single_loads.load_table_in_ranges, single_loads.ALL_LINES_SQL),
    (single_loads.load_table_single_connection, single_loads.ALL_DESCRIPTIONS_SQL),
    (single_loads.load_split_on_skewed_key, single_loads.ALL_LINES_SQL),
    (single_loads.load_split_on_timestamp, single_loads.ALL_CUSTOMERS_SQL),
    (single_loads.load_split_on_decimal, single_loads.ALL_PRODUCTS_SQL),
    (single_loads.load_with_stale_bounds, single_loads.ROWS_AROUND_BOUNDS_SQL),
    (single_loads.load_filtered_columns, single_loads.COURIER_ORDERS_SQL),
    (
        single_loads.load_lines_of_chosen_orders,
        single_loads.REJECTED_OR_CANCELLED_LINES_SQL,
    ),
    (single_loads.load_source_query, single_loads.SALES_BY_PRODUCT_MONTH_SQL),
    (single_loads.load_with_quarantine, single_loads.LINE_DESTINATIONS_SQL),
    (write_modes.overwrite_with_new_schema, write_modes.ALL_HEADERS_SQL),
    (write_modes.append_keeps_repeats, write_modes.DUPLICATED_CUSTOMER_ADDRESSES_SQL),
    (
        write_modes.append_with_schema_evolution,
        write_modes.LEGACY_AND_CURRENT_HEADERS_SQL,
    ),
    (write_modes.load_only_if_absent, write_modes.CREATE_ONLY_OUTCOMES_SQL),
    (
        incremental.incremental_append_by_key,
        incremental.LEGACY_HEADERS_AND_NEW_KEYS_SQL,
    ),
    (
        incremental.append_missing_orders,
        incremental.LEGACY_HEADERS_AND_MISSING_KEYS_SQL,
    ),
    (incremental.incremental_upsert_by_date, incremental.HEADERS_AFTER_MERGE_SQL),
    (incremental.incremental_lookback_audit, incremental.MISSES_BY_LOOKBACK_SQL),
    (incremental.sync_orders_by_revision, incremental.HEADERS_AT_SOURCE_REVISIONS_SQL),
    (incremental.sync_with_soft_deletes, incremental.HEADERS_WITH_DELETED_FLAG_SQL),
    (incremental.compact_appended_copy, shop.LATEST_LEGACY_HEADERS_SQL),
    (incremental.build_version_history, incremental.ORDER_HISTORY_SQL),
    (incremental.repair_drifted_months, incremental.MONTH_REPAIRS_SQL),
    (incremental.repair_drifted_line_months, incremental.LINE_MONTH_REPAIRS_SQL),
    (incremental.repair_drifted_lines, incremental.REPAIRED_LINES_SQL),
    (recovery.roll_back_refresh, recovery.VERSIONS_AFTER_ROLLBACK_SQL),
    (recovery.recover_orders_to_instant, recovery.POINT_IN_TIME_ORDERS_SQL),
    (recovery.audit_change_logs, recovery.LOG_GAPS_SQL),
    (audits.reconcile_counts_and_freshness, audits.SOURCE_AND_TARGET_STATS_SQL),
    (audits.reconcile_content_by_month, audits.MONTH_DIFFERENCES_SQL),
    (audits.diff_copy_against_source, audits.ORDER_CHANGES_SQL),
    (audits.locate_drift_by_key_range, audits.DRIFTED_LINE_RANGES_SQL),
    (audits.schema_drift_report, audits.HEADER_COLUMN_DRIFT_SQL),
    (audits.audit_repeated_keys, audits.DUPLICATE_KEYS_SQL),
    (audits.audit_orphans_after_load, audits.ORPHAN_COUNTS_SQL),
    (audits.audit_order_totals, audits.MISMATCHED_ORDERS_SQL),
    (planning.list_source_tables, planning.SOURCE_TABLES_SQL),
    (planning.split_key_bounds, planning.KEY_BOUNDS_SQL),
    (planning.equal_width_range_skew, planning.RANGE_SKEW_SQL),
    (planning.rank_split_columns, planning.PARTITION_COLUMN_RANKING_SQL),
    (planning.find_hot_split_keys, planning.HOT_KEYS_SQL),
    (planning.bisect_ranges_to_size, planning.BISECTED_RANGES_SQL),
    (planning.size_source_tables, planning.TABLE_SIZES_SQL),
    (structure.discover_references, structure.RANKED_REFERENCES_SQL),
]


def count(extract_dir: str, table: str) -> int:
    return fetch_sql_rows(extract_dir, f"SELECT count(*) FROM {table}")[0][0]


@pytest.mark.parametrize(
    "job, sql", JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(spark, extract, job, sql):
    assert_matches_sql(job(spark, extract), extract, sql)


def test_append_with_schema_drift_fails_without_writing(spark, extract):
    [result] = write_modes.append_rejects_schema_drift(spark, extract).collect()

    assert (result.status, result.row_count) == ("failed", 0)
    assert "tracking_code" in result.error
    assert (result.rows_in_target, result.columns_in_target) == (
        count(extract, shop.LEGACY_HEADERS),
        17,
    )


def test_balanced_ranges_are_evenly_sized_and_cover_all_order_lines(spark, extract):
    ranges = sorted(single_loads.load_in_balanced_ranges(spark, extract).collect())

    ids = sorted(
        line[0] for line in fetch_sql_rows(extract, single_loads.ALL_LINES_SQL)
    )
    assert [key_range.range_no for key_range in ranges] == list(range(16))
    offset = 0
    for key_range in ranges:
        expected_ids = ids[offset : offset + key_range.row_count] or [None]
        assert (key_range.first_id, key_range.last_id) == (
            expected_ids[0],
            expected_ids[-1],
        )
        assert abs(key_range.row_count - len(ids) / 16) <= 0.01 * len(ids) + 1
        offset += key_range.row_count
    assert offset == len(ids)


def test_hot_key_splitting_limits_read_skew(spark, extract):
    report_df = single_loads.load_with_hot_key_splitting(spark, extract)
    rows_per_read = [row.row_count for row in report_df.collect()]

    total_rows = count(extract, "src_sales_order_detail")
    assert sum(rows_per_read) == total_rows
    assert max(rows_per_read, default=0) <= 1.25 * total_rows / 16


def test_preview_returns_up_to_five_complete_rows(spark, extract):
    preview = planning.preview_source_table(spark, extract).collect()

    source_rows = set(fetch_sql_rows(extract, single_loads.ALL_LINES_SQL))
    assert sorted(row.row_no for row in preview) == list(
        range(1, min(5, len(source_rows)) + 1)
    )
    assert len({row[1:] for row in preview} & source_rows) == len(preview)


def test_profile_matches_exact_counts(spark, extract):
    profile = audits.profile_loaded_columns(spark, extract).collect()

    columns = fetch_sql_rows(
        extract,
        f"SELECT table_name, column_name, data_type FROM ({shop.TABLE_COLUMNS_SQL}) "
        f"WHERE starts_with(table_name, 'src_')",
    )
    length_exprs = {"string": "strlen({})", "binary": "octet_length({})"}
    exact_stats = fetch_sql_rows(
        extract,
        " UNION ALL ".join(
            f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), "
            f"max({length_exprs.get(data_type, 'NULL').format(column)}), count(DISTINCT {column}) FROM {table}"
            for table, column, data_type in columns
        ),
    )
    assert bag(row[:5] for row in profile) == bag(row[:5] for row in exact_stats)
    for row, (*_, distinct_count) in zip(sorted(profile), sorted(exact_stats)):
        assert abs(row.approx_distinct - distinct_count) <= 0.03 * distinct_count


def test_tuning_copies_all_rows_and_selects_one_config_within_connection_limit(
    spark, data_dir
):
    extract_dir = str(data_dir / "sf0.001")
    trials = planning.tune_fetch_size_and_partitions(spark, extract_dir).collect()

    total_rows = sum(
        count(extract_dir, spec.source_table) for spec in shop.PARTITIONED_LOADS
    )
    successful_trials = [trial for trial in trials if trial.status == "success"]
    assert {trial.row_count for trial in successful_trials} == {total_rows}
    assert (
        max(trial.peak_connections for trial in successful_trials)
        <= planning.MAX_CONNECTIONS
    )
    assert [trial.status for trial in trials if trial.chosen] == ["success"]
