"""Reports by contract, customer and holding company. Invoice totals are aggregated before joins."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from mergewright.functions.json import as_date, as_decimal, members
from mergewright.functions.numbers import MONEY_TYPE
from mergewright.operators.graph import find_roots
from mergewright.operators.nesting import nest_children, paginate_children
from mergewright.operators.skew import salted_join, with_group_aggregates
from mergewright.plans.finance import terms
from mergewright.workspace import materialize

# The JSON payload fields that hold a contract's billing dates.
BILLING_DATES = {
    "next_issue": "data_proxima_emissao",
    "next_due": "data_proximo_vencimento",
    "last_issue": "data_ultima_emissao",
}
RENEWAL_HORIZON_MONTHS = 3
BILLING_CYCLE = timedelta(days=30)


def renewing_contracts(
    service_contracts: DataFrame, parties: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Return active recurring contracts due for invoicing within the renewal horizon.

    Void invoices also count towards ``invoiced_this_cycle``.
    """
    contract_columns = ("contract_uuid", "customer_uuid", "customer_name")
    active = service_contracts.filter(
        (upper("status") == "ATIVO") & (col("recurring_value") > 0)
    )
    parsed = active.select(
        *contract_columns,
        "recurring_value",
        members(col("raw_payload"), BILLING_DATES.values()),
    )
    with_dates = parsed.withColumns(
        {name: as_date(col(field)) for name, field in BILLING_DATES.items()}
    )
    due = with_dates.filter(
        col("next_issue").between(as_of, add_months(lit(as_of), RENEWAL_HORIZON_MONTHS))
    )
    invoice_counts = (
        invoices.filter(terms.invoice_date() >= as_of - BILLING_CYCLE)
        .groupBy("contract_uuid")
        .count()
    )
    enriched = terms.with_party(
        due, parties, "customer_uuid", "party", spread_by=["contract_uuid"]
    )
    return enriched.join(invoice_counts, "contract_uuid", "left").select(
        *contract_columns,
        col("party_document").alias("customer_document"),
        "recurring_value",
        *BILLING_DATES,
        isnotnull("count").alias("invoiced_this_cycle"),
    )


def active_recurring(service_contracts: DataFrame, as_of: date) -> DataFrame:
    """Return recurring contracts that have not ended, including those with a future start date."""
    not_expired = isnull("end_date") | (col("end_date") >= as_of)
    is_billable = isnull("status") | ~upper("status").isin(*terms.ENDED_STATUSES)
    return service_contracts.filter(
        (col("recurring_value") > 0) & not_expired & is_billable
    ).select(
        "contract_uuid",
        "customer_uuid",
        "customer_name",
        "periodicity",
        "start_date",
        "end_date",
        "recurring_value",
        "status",
    )


def lifetime_value(service_contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum valid invoices per contract. Contracts with none have a total of zero."""
    invoice_totals = _aggregate_invoices(
        terms.filter_valid_invoices(invoices), "contract_uuid"
    )
    return service_contracts.join(invoice_totals, "contract_uuid", "left").select(
        "contract_uuid",
        "customer_uuid",
        "total_value",
        "recurring_value",
        zeroifnull("revenue").alias("invoiced_total"),
        zeroifnull("invoice_count").alias("invoice_count"),
        "first_invoice",
        "last_invoice",
    )


def receivables_aging(
    ledger_entries: DataFrame, parties: DataFrame, as_of: date
) -> DataFrame:
    """Assign aging buckets to overdue receivables with an outstanding balance.

    Entries marked overdue but due after `as_of` fall in the first bucket.
    """
    overdue = ledger_entries.filter(
        (col("kind") == terms.RECEIVABLE)
        & (col("status") == "OVERDUE")
        & isnotnull("due_date")
    )
    paid, unpaid = (
        as_decimal(col(field), terms.PAYLOAD_AMOUNT_TYPE)
        for field in ("pago", "nao_pago")
    )
    days_late = datediff(lit(as_of), "due_date")
    bucket = (
        when(days_late <= 30, "0-30")
        .when(days_late <= 60, "31-60")
        .when(days_late <= 90, "61-90")
        .otherwise("90+")
    )
    aging_columns = {
        "amount": col("amount"),
        "paid_amount": zeroifnull(paid),
        "open_amount": coalesce(unpaid, "amount"),
        "due_date": col("due_date"),
        "days_late": days_late,
        "bucket": bucket,
    }
    with_aging = overdue.select(
        "*", members(col("raw_payload"), ("pago", "nao_pago"))
    ).withColumns(aging_columns)
    enriched = terms.with_party(
        with_aging.filter("open_amount > 0"),
        parties,
        "party_uuid",
        "customer",
        spread_by=["entry_uuid"],
    )
    return enriched.select(
        "entry_uuid", "party_uuid", "customer_name", "customer_document", *aging_columns
    )


def customer_revenue(
    invoices: DataFrame, parties: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Sum valid invoices per customer since `months` months before `as_of`, including future-dated ones."""
    recent = terms.filter_valid_invoices(invoices).filter(
        terms.invoice_date() >= add_months(lit(as_of), -months)
    )
    return terms.with_party(
        _aggregate_invoices(recent, "customer_uuid"),
        parties,
        "customer_uuid",
        "customer",
    ).select(
        "customer_uuid",
        "customer_name",
        "customer_document",
        "revenue",
        "invoice_count",
        "first_invoice",
        "last_invoice",
    )


def roll_up_holding_revenue(parties: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each party's root holding, own revenue and group revenue. Ownership cycles have no root."""
    # A party whose parent has been deleted is treated as a root.
    edges = parties.filter("parent_id IS NOT NULL").select(
        col("id").alias("node"), col("parent_id").alias("parent")
    )
    valid_edges = salted_join(
        edges,
        parties.select(col("id").alias("parent")),
        ["parent"],
        "left_semi",
        spread_by=["node"],
    )
    roots = find_roots(valid_edges).withColumn("id", col("node"))
    is_root = isnull("node")
    invoice_totals = _aggregate_invoices(
        terms.filter_valid_invoices(invoices), "customer_uuid"
    ).withColumnRenamed("customer_uuid", "party_uuid")
    hierarchy = (
        parties.join(roots, "id", "left")
        .join(invoice_totals, "party_uuid", "left")
        .select(
            "id",
            when(is_root, col("id")).otherwise(col("root")).alias("top_id"),
            when(is_root, 0).otherwise(col("depth")).alias("depth"),
            zeroifnull("revenue").alias("own_revenue"),
        )
    )
    group_revenue = F.sum("own_revenue").cast(MONEY_TYPE).alias("group_revenue")
    with_totals = with_group_aggregates(
        materialize(hierarchy), ["top_id"], group_revenue, spread_by=["id"]
    )
    return with_totals.select(*hierarchy.columns, "group_revenue")


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find duplicate valid invoices by customer, contract, date and amount. The lowest id is the original.

    Null contracts match each other. Invoices with a null in any other key column are excluded.
    """
    valid_invoices = terms.filter_valid_invoices(invoices).withColumn(
        "invoice_date", terms.invoice_date()
    )
    key_columns = ("customer_uuid", "contract_uuid", "invoice_date", "amount")
    candidates = valid_invoices.dropna(
        subset=["customer_uuid", "invoice_date", "amount"]
    )
    keyed = candidates.select(
        "id", "invoice_uuid", struct(*key_columns).alias("content")
    )
    key_counts = keyed.groupBy("content").agg(
        F.min("id").alias("original_id"), count("*").alias("copies")
    )
    matched = salted_join(
        keyed, key_counts.filter("copies > 1"), ["content"], spread_by=["id"]
    )
    return matched.filter("id != original_id").select(
        "id", "invoice_uuid", "original_id", "content.*"
    )


def build_customer_documents(
    parties: DataFrame, service_contracts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build one row per party with all its contracts and invoices nested as arrays sorted by date."""
    party_key = col("customer_uuid").alias("party_uuid")
    nested = parties.select("party_uuid", "name")
    contracts = service_contracts.select(party_key, "id", "status", "start_date")
    nested = nest_children(
        nested, contracts, "party_uuid", "contracts", ["start_date", "id"]
    )
    nested = nest_children(
        nested,
        _select_invoice_lines(invoices),
        "party_uuid",
        "invoices",
        ["issue_date", "id"],
    )
    return nested.select(
        "party_uuid",
        "name",
        size("contracts").cast("bigint").alias("contract_count"),
        size("invoices").cast("bigint").alias("invoice_count"),
        "contracts",
        "invoices",
    )


def paginate_invoices(
    parties: DataFrame, invoices: DataFrame, page_size: int
) -> DataFrame:
    """Paginate the invoice arrays of `build_customer_documents`, for customers too large for one document."""
    pages = paginate_children(
        _select_invoice_lines(invoices),
        "party_uuid",
        "invoices",
        ["issue_date", "id"],
        page_size,
    )
    return salted_join(
        pages,
        parties.select("party_uuid"),
        ["party_uuid"],
        "left_semi",
        spread_by=["page"],
    )


def _select_invoice_lines(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        col("customer_uuid").alias("party_uuid"), "id", "issue_date", "amount"
    )


def _aggregate_invoices(invoices: DataFrame, key: str) -> DataFrame:
    return (
        invoices.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("revenue"),
            count("*").alias("invoice_count"),
            F.min(terms.invoice_date()).alias("first_invoice"),
            F.max(terms.invoice_date()).alias("last_invoice"),
        )
    )
