"""Accounting definitions shared by all finance reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from mergewright.operators.skew import salted_join

# Invoice statuses excluded from reports. Matching is exact, and invoices with a null status are included.
VOID_STATUSES = (
    "CANCELADA",
    "CANCELLED",
    "INUTILIZADA",
    "INUTILIZED",
    "REJEITADA",
    "REJECTED",
    "NEGADA",
    "NEGATED",
)

# Upper-case statuses of contracts that are no longer billed.
ENDED_STATUSES = ("CANCELADO", "CANCELLED", "ENCERRADO", "FINALIZADO", "INATIVO")

RECEIVABLE, PAYABLE = "RECEBER", "PAGAR"

# A centralised payout passes through the platform's account; a decentralised one is paid outside it.
CENTRALISED = "centralizado"
DECENTRALISED = "descentralizado"
OTHER = "outros"

# Regexes that classify a category by name. The first match wins, as "descentraliz" contains "centraliz".
CATEGORY_PATTERNS = {
    DECENTRALISED: "descentraliz|fora.*sistema|extra.*conta",
    CENTRALISED: "centraliz|repasse.*chief",
}

# Amounts in JSON payloads can have more decimal places than the table columns.
PAYLOAD_AMOUNT_TYPE = "decimal(24,8)"


def invoice_date() -> Column:
    """Return an invoice's reporting date: the accrual date, falling back to the issue date."""
    return coalesce("accrual_date", "issue_date")


def entry_date() -> Column:
    """Return a ledger entry's reporting date: the accrual date, falling back to the due date."""
    return coalesce("accrual_date", "due_date")


def filter_valid_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(isnull("status") | ~col("status").isin(*VOID_STATUSES))


def classify_ledger_entry() -> Column:
    """Classify a ledger entry by category name, returning null if it has no category."""
    name = col("category_name")
    matches = [
        when(name.rlike(f"(?is){pattern}"), label)
        for label, pattern in CATEGORY_PATTERNS.items()
    ]
    return when(
        isnotnull("category_uuid") & name.isNotNull(), coalesce(*matches, lit(OTHER))
    )


def with_party(
    df: DataFrame,
    parties: DataFrame,
    key: str,
    role: str,
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join `parties` on `key` to add ``<role>_name`` and ``<role>_document``, null if unmatched.

    If the join key may be skewed, set `spread_by` to columns that distinguish a party's rows to salt the join.
    """
    lookup_df = parties.select("party_uuid", "name", "document").toDF(
        key, f"{role}_name", f"{role}_document"
    )
    return (
        salted_join(df, lookup_df, [key], "left", spread_by=spread_by)
        if spread_by
        else df.join(lookup_df, key, "left")
    )
