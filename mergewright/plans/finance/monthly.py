"""Monthly finance reports. Each report omits months with no relevant activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from mergewright.functions.dates import month_of
from mergewright.functions.json import as_decimal, parse_json_strict
from mergewright.functions.numbers import MONEY_TYPE, rounded_ratio, sum_or_zero
from mergewright.operators.stacking import union_all
from mergewright.plans.finance import terms

CASH_TYPE = "decimal(32,8)"

# Flow types for non-payables. Payables use their category classification as the flow type.
_INVOICE, _RECEIVABLE = "invoice", "receivable"


def categories(ledger_entries: DataFrame) -> DataFrame:
    """Return the distinct ledger categories with their classification."""
    categories_df = (
        ledger_entries.select("category_uuid", "category_name").dropna().distinct()
    )
    return categories_df.withColumn("classification", terms.classify_ledger_entry())


def aggregate_totals(invoices: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Aggregate monthly totals for commission, payment volume and take rate, scanning each table once."""
    flow = col("flow")
    amount = col("amount")
    paid = col("paid")
    flows_df = union_all(
        [_extract_invoice_flows(invoices), _extract_ledger_flows(ledger_entries)]
    )
    monthly_df = flows_df.groupBy("month").agg(
        sum_or_zero(when(flow == _INVOICE, amount)).alias("invoiced"),
        sum_or_zero(when(flow == terms.CENTRALISED, amount)).alias("centralised"),
        sum_or_zero(when(flow == terms.DECENTRALISED, amount)).alias("decentralised"),
        sum_or_zero(when(flow == _RECEIVABLE, paid), CASH_TYPE).alias("cash_revenue"),
        sum_or_zero(when(flow == terms.CENTRALISED, paid), CASH_TYPE).alias(
            "cash_payout"
        ),
        bool_or(flow.isin(_INVOICE, terms.CENTRALISED) | paid.isNotNull()).alias(
            "has_commission"
        ),
        bool_or(flow.isin(_INVOICE, terms.DECENTRALISED)).alias("has_volume"),
    )
    commission = when(col("has_commission"), col("invoiced") - col("centralised"))
    volume = col("invoiced") + col("decentralised")
    return monthly_df.filter("month IS NOT NULL").withColumns(
        {
            "accrual_commission": commission.cast(MONEY_TYPE),
            "total_volume": volume.cast(MONEY_TYPE),
        }
    )


def compute_commission(monthly_totals: DataFrame) -> DataFrame:
    """Compute revenue minus centralised payouts on an accrual (invoiced) and cash (settled) basis."""
    return monthly_totals.filter("has_commission").select(
        "month",
        col("invoiced").alias("accrual_revenue"),
        col("centralised").alias("accrual_payout"),
        "accrual_commission",
        "cash_revenue",
        "cash_payout",
        (col("cash_revenue") - col("cash_payout"))
        .cast(CASH_TYPE)
        .alias("cash_commission"),
    )


def compute_payment_volume(monthly_totals: DataFrame) -> DataFrame:
    """Return monthly payment volume: invoiced revenue plus payouts made outside the platform."""
    return monthly_totals.filter("has_volume").select(
        "month", "invoiced", "decentralised", "total_volume"
    )


def compute_take_rate(monthly_totals: DataFrame, as_of: date) -> DataFrame:
    """Divide accrual commission by payment volume, where positive, for months closed by `as_of`."""
    closed_months_df = monthly_totals.filter(
        col("has_volume") & (col("month") < as_of.replace(day=1))
    )
    volume = col("total_volume")
    rate = when(volume > 0, rounded_ratio(col("accrual_commission"), volume, 25, 4))
    return closed_months_df.select(
        "month", "total_volume", "accrual_commission", rate.alias("take_rate")
    )


def payouts(ledger_entries: DataFrame, parties: DataFrame) -> DataFrame:
    """Sum centralised and decentralised payables, settled or not, by month, payee and category name."""
    payables_df = ledger_entries.filter(col("kind") == terms.PAYABLE).withColumns(
        {
            "month": month_of(terms.entry_date()),
            "classification": terms.classify_ledger_entry(),
        }
    )
    group_columns = ("month", "party_uuid", "category_name", "classification")
    totals_df = (
        payables_df.filter(
            isnotnull("month")
            & col("classification").isin(terms.CENTRALISED, terms.DECENTRALISED)
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("total_amount"),
            count("*").alias("entry_count"),
        )
    )
    enriched_df = terms.with_party(totals_df, parties, "party_uuid", "payee")
    return enriched_df.select(
        *group_columns, "payee_name", "payee_document", "total_amount", "entry_count"
    )


def _extract_invoice_flows(invoices: DataFrame) -> DataFrame:
    month = month_of(terms.invoice_date()).alias("month")
    return terms.filter_valid_invoices(invoices).select(
        month, lit(_INVOICE).alias("flow"), "amount"
    )


def _extract_ledger_flows(ledger_entries: DataFrame) -> DataFrame:
    """Return each entry's month, flow type and amount, plus the ``paid`` amount for cash-basis entries."""
    kind = col("kind")
    flow = when(kind == terms.RECEIVABLE, _RECEIVABLE).when(
        kind == terms.PAYABLE, terms.classify_ledger_entry()
    )
    # The cash basis requires an accrual date (no fallback), so its entries have the same month on both bases.
    is_cash = (
        (col("status") == "ACQUITTED")
        & isnotnull("accrual_date")
        & col("flow").isin(_RECEIVABLE, terms.CENTRALISED)
    )
    payload = parse_json_strict(col("raw_payload"), "struct<pago: variant>")
    paid = when(is_cash, as_decimal(payload["pago"], terms.PAYLOAD_AMOUNT_TYPE)).alias(
        "paid"
    )
    month = month_of(terms.entry_date()).alias("month")
    return ledger_entries.withColumn("flow", flow).select(month, "flow", "amount", paid)
