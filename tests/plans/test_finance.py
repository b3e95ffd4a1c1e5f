from datetime import date, timedelta
from decimal import Decimal

from mergewright.plans.finance import accounts, jobs, monthly
from mergewright.sql import load_definitions
from tests.support import assert_matches_sql, assert_rows, physical_plan, table

AS_OF = date(2025, 6, 15)


def make_payable(category, amount, due_date):
    return {
        "kind": "PAGAR",
        "category_uuid": "c",
        "category_name": category,
        "amount": amount,
        "due_date": due_date,
    }


def test_take_rate_counts_valid_invoices_and_both_payout_types_in_closed_months(spark):
    invoices = [
        {"amount": 1000, "issue_date": "2025-05-31"},
        {"amount": 500, "issue_date": "2025-05-02", "status": "CANCELADA"},
        {"amount": 700, "issue_date": "2025-05-02", "accrual_date": "2025-06-01"},
    ]
    entries = [
        make_payable("Honorários centralizados", 600, "2025-05-10"),
        make_payable("Honorários descentralizados", 250, "2025-05-10"),
        make_payable("Pago fora\ndo sistema", 80, "2025-04-10"),
        make_payable("Juros", 5, "2025-03-10"),
    ]
    totals_df = monthly.aggregate_totals(
        table(spark, "invoices", invoices), table(spark, "ledger_entries", entries)
    )
    assert_rows(
        monthly.compute_take_rate(totals_df, AS_OF),
        [
            (date(2025, 5, 1), 1250, 400, Decimal("0.32")),
            (date(2025, 4, 1), 80, None, None),
        ],
    )


def test_aging_buckets_include_their_upper_bound(spark):
    expected_buckets = {-1: "0-30", 30: "0-30", 31: "31-60", 90: "61-90", 91: "90+"}
    overdue_entry = {
        "kind": "RECEBER",
        "status": "OVERDUE",
        "amount": 10,
        "raw_payload": "{}",
    }
    entries = [
        overdue_entry | {"due_date": AS_OF - timedelta(days)}
        for days in expected_buckets
    ]
    entries.append(
        overdue_entry | {"due_date": AS_OF, "raw_payload": '{"nao_pago": 0}'}
    )
    aging_df = accounts.receivables_aging(
        table(spark, "ledger_entries", entries), table(spark, "parties", []), AS_OF
    )
    assert_rows(aging_df.select("days_late", "bucket"), expected_buckets.items())


def test_contract_with_only_void_invoices_has_zero_lifetime_value(spark):
    invoices_df = table(
        spark,
        "invoices",
        [
            {
                "contract_uuid": "c",
                "status": "NEGADA",
                "amount": 5,
                "issue_date": "2025-01-01",
            }
        ],
    )
    result_df = accounts.lifetime_value(
        table(spark, "service_contracts", [{"contract_uuid": "c"}]), invoices_df
    )
    assert_rows(
        result_df.select(
            "invoiced_total", "invoice_count", "first_invoice", "last_invoice"
        ),
        [(0, 0, None, None)],
    )


def test_refresh_overwrites_reports_and_matches_sql_definitions(
    spark, data_root, target
):
    data_dir = str(data_root / "sf0.001")
    sql_definitions = load_definitions()
    jobs.finance_refresh(
        spark, data_dir, as_of=date(2024, 1, 1), target_dir=target.root
    )
    jobs.finance_refresh(spark, data_dir, target_dir=target.root)
    release = target.current()
    assert len(release.tables) == 10
    for name in release.tables:
        assert_matches_sql(release.read(name), sql_definitions[name], data_dir)


def test_reports_read_raw_payload_only_when_needed(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert "raw_payload" not in physical_plan(
        jobs.monthly_payment_volume(spark, data_dir)
    )
    aging_plan = physical_plan(jobs.receivables_aging(spark, data_dir))
    assert (
        "EqualTo(status,OVERDUE)" in aging_plan and aging_plan.count("from_json") == 1
    )
