"""Survey queries against plain SQL statements of their results, at two scales."""

import pytest

from snapflow.plans import comparisons, history, landing_log, loads, oracle_sql, publications, reports, zones
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (zones.current_surveys, oracle_sql.CURRENT_SURVEYS_SQL),
    (zones.current_revisions, oracle_sql.CURRENT_REVISIONS_SQL),
    (zones.current_revisions_null_safe, oracle_sql.CURRENT_REVISIONS_NULL_SAFE_SQL),
    (zones.rank_versions, oracle_sql.RANK_VERSIONS_SQL),
    (zones.drop_exact_duplicates, oracle_sql.DROP_EXACT_DUPLICATES_SQL),
    (zones.distinct_revisions, oracle_sql.DISTINCT_REVISIONS_SQL),
    (zones.orphan_revisions, oracle_sql.ORPHAN_REVISIONS_SQL),
    (zones.reversed_surveys, oracle_sql.REVERSED_SURVEYS_SQL),
    (reports.nps_by_store, oracle_sql.NPS_BY_STORE_SQL),
    (reports.nps_by_employee, oracle_sql.NPS_BY_EMPLOYEE_SQL),
    (reports.nps_by_source, oracle_sql.NPS_BY_SOURCE_SQL),
    (reports.nps_by_journey, oracle_sql.NPS_BY_JOURNEY_SQL),
    (reports.nps_by_month, oracle_sql.NPS_BY_MONTH_SQL),
    (reports.nps_by_store_month, oracle_sql.NPS_BY_STORE_MONTH_SQL),
    (reports.rating_distribution, oracle_sql.RATING_DISTRIBUTION_SQL),
    (reports.store_rank_by_nps, oracle_sql.STORE_RANK_BY_NPS_SQL),
    (reports.customer_response_history, oracle_sql.CUSTOMER_RESPONSE_HISTORY_SQL),
    (reports.transactions_with_several_surveys, oracle_sql.TRANSACTIONS_WITH_SEVERAL_SURVEYS_SQL),
    (reports.detractor_worklist, oracle_sql.DETRACTOR_WORKLIST_SQL),
    (reports.rating_changes, oracle_sql.RATING_CHANGES_SQL),
    (history.current_state_as_of, oracle_sql.CURRENT_STATE_AS_OF_SQL),
    (reports.nps_by_store_week, oracle_sql.NPS_BY_STORE_WEEK_SQL),
    (landing_log.replayed_batches, oracle_sql.REPLAYED_BATCHES_SQL),
    (landing_log.survey_version_counts, oracle_sql.SURVEY_VERSION_COUNTS_SQL),
    (landing_log.select_window, oracle_sql.SELECT_WINDOW_SQL),
    (landing_log.landing_gaps, oracle_sql.LANDING_GAPS_SQL),
    (loads.cursor_state, oracle_sql.CURSOR_STATE_SQL),
    (loads.backfill_windows, oracle_sql.BACKFILL_WINDOWS_SQL),
    (loads.plan_windows, oracle_sql.PLAN_WINDOWS_SQL),
    (reports.late_arrivals, oracle_sql.LATE_ARRIVALS_SQL),
    (reports.response_delay_by_store, oracle_sql.RESPONSE_DELAY_BY_STORE_SQL),
    (reports.repeat_detractors, oracle_sql.REPEAT_DETRACTORS_SQL),
    (reports.revision_activity_by_operator, oracle_sql.REVISION_ACTIVITY_BY_OPERATOR_SQL),
    (reports.revision_turnaround, oracle_sql.REVISION_TURNAROUND_SQL),
    (reports.employee_scorecard, oracle_sql.EMPLOYEE_SCORECARD_SQL),
    (reports.store_month_trend, oracle_sql.STORE_MONTH_TREND_SQL),
    (reports.nps_cube_store_journey, oracle_sql.NPS_CUBE_STORE_JOURNEY_SQL),
    (zones.flatten_surveys, oracle_sql.FLATTEN_SURVEYS_SQL),
    (zones.flatten_revisions, oracle_sql.FLATTEN_REVISIONS_SQL),
    (zones.refresh_tables, oracle_sql.CURRENT_FLAT_SNAPSHOTS_SQL),
    (landing_log.landing_batch_counts, oracle_sql.LANDING_BATCH_COUNTS_SQL),
    (landing_log.stale_refetches, oracle_sql.STALE_REFETCHES_SQL),
    (reports.nps_by_day_rolling, oracle_sql.NPS_BY_DAY_ROLLING_SQL),
    (landing_log.validate_snapshots, oracle_sql.VALIDATE_SNAPSHOTS_SQL),
    (landing_log.quarantine_bad_snapshots, oracle_sql.QUARANTINE_BAD_SNAPSHOTS_SQL),
    (landing_log.landing_lag_profile, oracle_sql.LANDING_LAG_PROFILE_SQL),
    (landing_log.motive_counts, oracle_sql.MOTIVE_COUNTS_SQL),
    (landing_log.motives_by_store, oracle_sql.MOTIVES_BY_STORE_SQL),
    (landing_log.top_negative_motives_per_store, oracle_sql.TOP_NEGATIVE_MOTIVES_PER_STORE_SQL),
    (landing_log.motive_cooccurrence, oracle_sql.MOTIVE_COOCCURRENCE_SQL),
    (loads.page_counts, oracle_sql.PAGE_COUNTS_SQL),
    (loads.advance_cursor, oracle_sql.ADVANCE_CURSOR_SQL),
    (landing_log.motive_trend_by_month, oracle_sql.MOTIVE_TREND_BY_MONTH_SQL),
    (loads.cursor_lag, oracle_sql.CURSOR_LAG_SQL),
    (reports.detractor_recovery, oracle_sql.DETRACTOR_RECOVERY_SQL),
    (publications.trusted_table_changes, oracle_sql.TRUSTED_TABLE_CHANGES_SQL),
    (comparisons.customer_first_vs_repeat_nps, oracle_sql.CUSTOMER_FIRST_VS_REPEAT_NPS_SQL),
    (comparisons.motive_nps_impact, oracle_sql.MOTIVE_NPS_IMPACT_SQL),
    (comparisons.nps_before_after_edits, oracle_sql.NPS_BEFORE_AFTER_EDITS_SQL),
    (comparisons.nps_change_drivers, oracle_sql.NPS_CHANGE_DRIVERS_SQL),
    (comparisons.survey_revision_diff, oracle_sql.SURVEY_REVISION_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_matches_sql(job(spark, d), d, sql)
