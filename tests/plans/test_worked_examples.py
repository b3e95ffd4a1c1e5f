"""Tests with hand-computed results, so rules are not checked only against a reimplementation of the same logic."""

from datetime import date
from decimal import Decimal

import pytest

from mergewright.jobs import all_jobs
from tests.support import assert_rows, write_tables

CAPTURE = {
    "db_id": 1,
    "captured_at": "2025-06-01 10:00:00",
    "backend_type": "client backend",
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_acl_row(object_kind, object_name, column_name, *grants):
    acl = [
        dict(zip(("grantee", "privilege"), grant.split(), strict=True))
        for grant in grants
    ]
    return {
        "db_id": 1,
        "area": "main",
        "object_kind": object_kind,
        "object_name": object_name,
        "column_name": column_name,
        "acl": acl,
    }


def test_funnel_counts_distinct_executives_and_measures_time_to_first_activation(run):
    status_changes = [
        (1, "waiting_approval", "01-02"),
        (1, "active", "01-04"),
        (1, "active", "03-01"),
        (2, "active", "01-07"),
        (3, "rejected", "01-05"),
        (3, "active", "06-16"),
    ]
    audit_log = [
        {"id": key, "item_type": "Executive", "item_id": exec_id, "event": "update"}
        | {
            "object_changes": f"---\nstatus:\n- pending\n- {status}\n",
            "created_at": f"2025-{day} 00:00:00",
        }
        for key, (exec_id, status, day) in enumerate(status_changes)
    ]
    signup_days = {1: "01-01", 2: "01-01", 3: "01-01", 4: "02-01", 5: "06-16"}
    executives = [
        {"id": key, "created_at": f"2025-{day} 12:00:00"}
        for key, day in signup_days.items()
    ]
    assert_rows(
        run("activation_funnel", executives=executives, audit_log=audit_log),
        [
            (date(2025, 1, 1), 3, 1, 2, 1, Decimal("0.6667"), Decimal("4.5")),
            (date(2025, 2, 1), 1, 0, 0, 0, 0, None),
        ],
    )


def test_duplicate_detection_compares_only_valid_invoices(run):
    base_invoice = {
        "customer_uuid": "c",
        "accrual_date": "2025-01-01",
        "amount": "5.00",
    }
    overrides = [
        {"status": "CANCELADA"},
        {},
        {"accrual_date": None, "issue_date": "2025-01-01"},
        {"amount": "5.01"},
        {"contract_uuid": "k"},
        {"accrual_date": "2025-01-02"},
        {"customer_uuid": None},
        {"customer_uuid": None},
    ]
    invoices = [
        base_invoice | override | {"id": key} for key, override in enumerate(overrides)
    ]
    assert_rows(
        run("duplicate_invoices", invoices=invoices).select("id", "original_id"),
        [(2, 1)],
    )


def test_source_conflicts_match_on_exact_id_string_and_report_null_side(run):
    sources = [
        {
            "id": "7",
            "source_table": "active",
            "enrichment_status": "done",
            "all_job_titles": [],
            "is_deleted": True,
        },
        {
            "id": "7",
            "source_table": "all",
            "enrichment_status": "Done",
            "quality_score": "1.00",
            "is_deleted": True,
        },
        {"id": "8", "source_table": "active", "enrichment_status": "done"},
        {"id": "08", "source_table": "all"},
    ]
    assert_rows(
        run("source_conflicts", profile_sources=sources).select(
            "column_name", "conflict"
        ),
        [
            ("enrichment_status", "different"),
            ("all_job_titles", "all_null"),
            ("quality_score", "active_null"),
        ],
    )


def test_discarded_rows_report_first_matching_reason(run):
    expected_discards = [
        ("x", "other", None, "unknown_source"),
        ("7\n", "all", None, "malformed_key"),
        ("9" * 19, "all", None, "overflow"),
        ("8", "active", 8, "no_match"),
        ("8", "all", 8, "no_match"),
        ("7", "all", 7, "outranked"),
        ("007", "active", 7, "outranked"),
    ]
    sources = [
        {"id": key, "source_table": source}
        for key, source, *_ in [*expected_discards, ("07", "active")]
    ]
    assert_rows(
        run("merge_discards", profile_sources=sources, executives=[{"id": 7}]),
        expected_discards,
    )


def test_entitlement_summary_separates_table_and_column_grants(run):
    catalog = [
        make_acl_row(
            "table", "deals", None, "lead UPDATE", "lead SELECT", "lead SELECT"
        ),
        make_acl_row("table", "deals", "id", "lead INSERT"),
        make_acl_row("table", "jobs", "id", "lead SELECT", "reader SELECT"),
        make_acl_row("table", "jobs", "title", "lead UPDATE", "lead SELECT"),
        make_acl_row("view", "report", None, "lead SELECT"),
        make_acl_row("role", "lead", None, "reader INHERIT"),
    ]
    assert_rows(
        run("summarize_entitlements", db_catalog=catalog),
        [
            (1, "lead", "deals", "SELECT, UPDATE", "INSERT", 1, 2, 3),
            (1, "lead", "jobs", None, "SELECT, UPDATE", 2, 2, 3),
            (1, "reader", "jobs", None, "SELECT", 1, 1, 1),
        ],
    )


def test_entitlement_audit_resolves_role_inheritance_and_table_level_grants(run):
    catalog = [
        make_acl_row("role", "staff", None, "team INHERIT"),
        make_acl_row(
            "role",
            "team",
            None,
            "agent_lead INHERIT",
            "agent_worker INHERIT",
            "agent_reader NOINHERIT",
        ),
        make_acl_row("table", "executives", "name", "staff SELECT"),
        make_acl_row("table", "executives", None, "agent_reader SELECT"),
        make_acl_row("table", "campaigns", None, "staff SELECT"),
        make_acl_row("table", "deals", None, "team UPDATE"),
    ]
    failures_df = run("audit_entitlements", db_catalog=catalog).filter(
        "status = 'FAIL'"
    )
    assert_rows(
        failures_df.select("role_name", "table_name", "column_name", "allowed"),
        [
            ("agent_reader", "executives", "document", True),
            ("agent_reader", "campaigns", "id", False),
            ("agent_worker", "deals", None, True),
        ],
    )


def test_session_age_uses_query_start_and_falls_back_to_backend_start(run):
    before_capture = "2025-06-01 09:59:58"
    after_capture = "2025-06-01 10:00:01"
    sessions = [
        {"pid": 1},
        {"pid": 2, "state": "active", "backend_start": before_capture},
        {
            "pid": 3,
            "state": "active",
            "backend_start": before_capture,
            "query_start": after_capture,
            "query_text": " a \n\tb",
        },
        {"pid": 4, "state": "active", "backend_type": "autovacuum worker"},
        {"pid": 1},
    ]
    ages_df = run(
        "session_ages", db_sessions=[CAPTURE | session for session in sessions]
    )
    assert_rows(
        ages_df.select("position", "pid", "age_micros", "statement"),
        [(1, 3, -1_000_000, " a b"), (2, 2, 2_000_000, None), (3, 1, None, None)],
    )


def test_lock_waits_report_only_ungranted_locks_with_first_blocker(run):
    locks = [
        {"relation": name, "granted": granted}
        for name, granted in (("a", True), ("b", None), ("c", False))
    ]
    blocked_session = CAPTURE | {"pid": 1, "locks": locks, "blockers": [9, 2]}
    sessions = [
        blocked_session,
        blocked_session,
        CAPTURE | {"pid": 2, "locks": locks[2:], "blockers": []},
        CAPTURE | {"pid": 3},
    ]
    waits_df = run("lock_waits", db_sessions=sessions)
    assert_rows(
        waits_df.select("pid", "lock_number", "relation", "waiting_for_pid"),
        [(1, 3, "c", 9), (2, 1, "c", None)],
    )
