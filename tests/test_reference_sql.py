"""Jobs compared row for row (as multisets) with reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from vitalis.plans import analytics, current, enrich, quality

CASES = [
    ("landing", quality.landing_file_gate, quality.LANDING_VERDICTS_SQL),
    ("temporal", quality.temporal_gate_job, quality.TEMPORAL_GATE_RESULTS_SQL),
    ("ref_valid", quality.referential_valid_tests, quality.REFERENTIAL_VALID_TESTS_SQL),
    ("ref_orphan", quality.referential_orphan_tests, quality.REFERENTIAL_ORPHAN_TESTS_SQL),
    ("lifecycle", quality.lifecycle_gate_job, quality.LIFECYCLE_GATE_SQL),
    ("mandatory", quality.mandatory_gate_job, quality.MANDATORY_GATE_TESTS_SQL),
    ("domain", quality.domain_gate_job, quality.DOMAIN_GATE_TESTS_SQL),
    ("contract", quality.contract_gates_tests, quality.CONTRACT_GATES_TESTS_SQL),
    ("dq", quality.dq_metrics, quality.DQ_METRICS_SQL),
    ("replay", quality.quarantine_replay, quality.QUARANTINE_REPLAY_SQL),
    ("gaps", quality.landing_freshness_gaps, quality.LANDING_FRESHNESS_GAPS_SQL),
    ("tests_now", current.test_status_upsert, current.CURRENT_TESTS_SQL),
    ("results_now", current.lab_result_upsert, current.CURRENT_RESULTS_SQL),
    ("employees_now", current.employee_master_upsert, current.CURRENT_EMPLOYEES_SQL),
    ("lateness", current.late_arrival_report, current.LATE_ARRIVAL_REPORT_SQL),
    ("transitions", current.status_transition_audit, current.STATUS_TRANSITION_AUDIT_SQL),
    ("restatement", current.late_result_restatement, current.LATE_RESULT_RESTATEMENT_SQL),
    ("conflicts", analytics.duplicate_result_conflicts, analytics.DUPLICATE_RESULT_CONFLICTS_SQL),
    ("rolling", analytics.rolling_7day_test_volume, analytics.ROLLING_7DAY_TEST_VOLUME_SQL),
    ("tokens", enrich.linkable_token, enrich.LINKABLE_TOKEN_SQL),
    ("masks", enrich.format_mask_phi, enrich.FORMAT_MASK_PHI_SQL),
    ("salted_agg", enrich.salted_aggregation_job, enrich.PROVIDER_AMOUNTS_SQL),
    ("salted_join", enrich.salted_join_job, enrich.RESULTS_WITH_EMPLOYEES_SQL),
    ("codes", enrich.broadcast_code_lookup, enrich.RESULTS_WITH_CODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
