"""Publish all finance reports in a single release."""

from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from mergewright.functions.numbers import sum_or_zero
from mergewright.plans.finance import accounts, monthly
from mergewright.session import map_concurrently
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.target import Target
from mergewright.workspace import materialize

# The column summed to produce each report's control total.
CONTROL_COLUMNS = {
    "monthly_commission": "accrual_commission",
    "monthly_payment_volume": "total_volume",
    "monthly_take_rate": "accrual_commission",
    "monthly_payouts": "total_amount",
    "renewing_contracts": "recurring_value",
    "active_recurring_contracts": "recurring_value",
    "contract_lifetime_value": "invoiced_total",
    "receivables_aging": "open_amount",
    "customer_revenue_12m": "revenue",
}

_CONTROL_TOTAL_TYPE = "decimal(34,8)"


def refresh_reports(
    service_contracts: DataFrame,
    invoices: DataFrame,
    ledger_entries: DataFrame,
    parties: DataFrame,
    as_of: date,
    target: Target,
) -> DataFrame:
    """Overwrite all ten reports in one release and return the written row counts and control totals."""
    cached_totals = cache(
        lambda: materialize(monthly.aggregate_totals(invoices, ledger_entries))
    )
    lock = Lock()

    def get_totals() -> DataFrame:
        """Return the cached monthly totals. Only the three reports that share them block on the lock."""
        with lock:
            return cached_totals()

    report_builders = {
        "classify_categories": partial(monthly.categories, ledger_entries),
        "monthly_commission": lambda: monthly.compute_commission(get_totals()),
        "monthly_payment_volume": lambda: monthly.compute_payment_volume(get_totals()),
        "monthly_take_rate": lambda: monthly.compute_take_rate(get_totals(), as_of),
        "monthly_payouts": partial(monthly.payouts, ledger_entries, parties),
        "renewing_contracts": partial(
            accounts.renewing_contracts, service_contracts, parties, invoices, as_of
        ),
        "active_recurring_contracts": partial(
            accounts.active_recurring, service_contracts, as_of
        ),
        "contract_lifetime_value": partial(
            accounts.lifetime_value, service_contracts, invoices
        ),
        "receivables_aging": partial(
            accounts.receivables_aging, ledger_entries, parties, as_of
        ),
        "customer_revenue_12m": partial(
            accounts.customer_revenue, invoices, parties, as_of
        ),
    }
    draft = target.draft()

    def write_report(name: str) -> tuple:
        control_column = CONTROL_COLUMNS.get(name)
        control_total = (
            sum_or_zero(control_column, _CONTROL_TOTAL_TYPE)
            if control_column
            else lit(None)
        )
        return (
            name,
            *draft.write(name, report_builders[name]())
            .agg(count("*"), control_total)
            .first(),
        )

    summary_rows = map_concurrently(target.spark, write_report, report_builders)
    draft.properties["as_of"] = as_of.isoformat()
    draft.publish()
    return create_small_dataframe(
        target.spark,
        summary_rows,
        f"report string, row_count bigint, control_total {_CONTROL_TOTAL_TYPE}",
    )
