"""Finance jobs. Jobs that write output publish to `target_dir`, or to a new scratch target by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mergewright.plans.finance import accounts, monthly
from mergewright.plans.finance.refresh import refresh_reports
from mergewright.plans.settings import AS_OF
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import Target


def classify_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ledger category by name as a centralised payout, a decentralised payout or neither."""
    return monthly.categories(read_table(spark, data_dir, "ledger_entries"))


def monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, payouts and commission on both an accrual and a cash basis."""
    return monthly.compute_commission(_monthly_totals(spark, data_dir))


def monthly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment volume: invoiced amounts plus off-platform payments."""
    return monthly.compute_payment_volume(_monthly_totals(spark, data_dir))


def monthly_take_rate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the take rate (the marketplace's share of payment volume) for each closed month."""
    return monthly.compute_take_rate(_monthly_totals(spark, data_dir), as_of)


def monthly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payouts by payee, month and category."""
    return monthly.payouts(**read_tables(spark, data_dir, "ledger_entries", "parties"))


def renewing_contracts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List recurring contracts to invoice in the next three months, flagging those billed this cycle."""
    tables = read_tables(spark, data_dir, "service_contracts", "parties", "invoices")
    return accounts.renewing_contracts(**tables, as_of=as_of)


def active_recurring_contracts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the contracts that contribute to current recurring revenue."""
    return accounts.active_recurring(
        read_table(spark, data_dir, "service_contracts"), as_of
    )


def contract_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's invoiced total with its contracted value."""
    return accounts.lifetime_value(
        **read_tables(spark, data_dir, "service_contracts", "invoices")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List overdue receivables with their outstanding balance, days past due and aging bucket."""
    return accounts.receivables_aging(
        **read_tables(spark, data_dir, "ledger_entries", "parties"), as_of=as_of
    )


def customer_revenue_12m(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Sum each customer's revenue over the last twelve months."""
    return accounts.customer_revenue(
        **read_tables(spark, data_dir, "invoices", "parties"), as_of=as_of
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate invoices, which inflate every revenue report."""
    return accounts.find_duplicate_invoices(read_table(spark, data_dir, "invoices"))


def holding_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue to the root holding company through ownership hierarchies of any depth."""
    return accounts.roll_up_holding_revenue(
        **read_tables(spark, data_dir, "parties", "invoices")
    )


def nest_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per party that lists all its contracts and invoices in date order."""
    return accounts.build_customer_documents(
        **read_tables(spark, data_dir, "parties", "service_contracts", "invoices")
    )


def page_customer_invoices(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate each party's invoices to keep document size bounded for large customers."""
    return accounts.paginate_invoices(
        **read_tables(spark, data_dir, "parties", "invoices"), page_size=page_size
    )


def finance_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    target_dir: str | None = None
) -> DataFrame:
    """Publish the ten finance reports together from the same input data, with a control total for each."""
    tables = read_tables(
        spark, data_dir, "service_contracts", "invoices", "ledger_entries", "parties"
    )
    return refresh_reports(**tables, as_of=as_of, target=Target(spark, target_dir))


def _monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.aggregate_totals(
        **read_tables(spark, data_dir, "invoices", "ledger_entries")
    )
