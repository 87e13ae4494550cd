"""Balance-risk jobs against their plain-SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from switchyard.plans.risk import queries as q
from switchyard.plans.risk import reference_sql as sql
from tests.support import assert_same

CASES = [
    (q.customer_birth_year_stream, sql.CUSTOMER_BIRTH_YEARS_SQL),
    (q.balance_test_stream, sql.BALANCE_TESTS_SQL),
    (q.customer_risk_trend, sql.CUSTOMER_RISK_TREND_SQL),
    (q.risk_score_stream, sql.RISK_SCORES_SQL),
    (q.change_feed_quarantine, sql.CHANGE_FEED_QUARANTINE_SQL),
    (q.risk_event_quarantine, sql.RISK_EVENT_QUARANTINE_SQL),
    (q.risk_enrichment_stream, sql.RISK_ENRICHMENT_SQL),
    (q.risk_by_birth_year, sql.RISK_BY_BIRTH_YEAR_SQL),
    (q.latest_customer_profile, sql.LATEST_CUSTOMER_PROFILE_SQL),
    (q.risk_enrichment_static_profiles, sql.STATIC_ENRICHMENT_SQL),
    (q.customer_profile_history, sql.PROFILE_HISTORY_SQL),
    (q.latest_risk_by_customer, sql.LATEST_RISK_BY_CUSTOMER_SQL),
    (q.risk_score_running_stats, sql.RISK_SCORE_RUNNING_STATS_SQL),
    (q.risk_orphan_scores, sql.RISK_ORPHAN_SCORES_SQL),
    (q.customers_by_birth_year, sql.CUSTOMERS_BY_BIRTH_YEAR_SQL),
    (q.daily_risk_by_birth_year, sql.DAILY_RISK_BY_BIRTH_YEAR_SQL),
    (q.score_histogram, sql.SCORE_HISTOGRAM_SQL),
    (q.profiles_without_scores, sql.PROFILES_WITHOUT_SCORES_SQL),
    (q.risk_score_tests, sql.RISK_SCORE_TESTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, con_small, job, statement):
    assert_same(job(spark, sf_small), con_small, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, con_odd, job, statement):
    assert_same(job(spark, odd_dir), con_odd, statement)
