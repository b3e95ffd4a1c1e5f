"""Data quality constraints for the marketplace tables."""

from mergewright.operators.constraints import (
    Constraints,
    ForeignKey,
    RowRule,
    UniqueKey,
)
from mergewright.sources.schemas import DEFAULT_DIMENSIONS

UNIQUE_KEYS = (
    UniqueKey("view_id", "page_views", ["id"]),
    UniqueKey("executive_document", "executives", ["document"]),
    UniqueKey("deal_contact", "deals", ["org_document", "person_name"]),
    UniqueKey("deal_version", "deal_versions", ["deal_id", "version"]),
    UniqueKey("one_active_version", "deal_versions", ["deal_id"], where="is_active"),
)

ROW_RULES = (
    RowRule("name_present", "executives", "name IS NOT NULL"),
    RowRule(
        "status_allowed",
        "executives",
        "status IN ('active', 'pending', 'waiting_approval', 'inactive', 'rejected')",
    ),
    RowRule(
        "vector_size", "executives", f"array_size(embedding) = {DEFAULT_DIMENSIONS}"
    ),
    RowRule("time_order", "executives", "updated_at >= created_at"),
    RowRule("score_range", "profile_sources", "quality_score BETWEEN 0 AND 100"),
    RowRule("status_length", "profile_sources", "length(enrichment_status) <= 20"),
    RowRule("date_order", "service_contracts", "end_date >= start_date"),
    RowRule(
        "issued_has_date", "invoices", "status != 'EMITIDA' OR issue_date IS NOT NULL"
    ),
)

FOREIGN_KEYS = (
    ForeignKey("invoices", "contract_uuid", "service_contracts", "contract_uuid"),
    ForeignKey("invoices", "customer_uuid", "parties", "party_uuid"),
    ForeignKey("service_contracts", "customer_uuid", "parties", "party_uuid"),
    ForeignKey("ledger_entries", "party_uuid", "parties", "party_uuid"),
    ForeignKey("parties", "parent_id", "parties", "id"),
)

CONSTRAINTS = Constraints(UNIQUE_KEYS, ROW_RULES, FOREIGN_KEYS)

# Foreign keys between the two services were never declared, so they are inferred from these column names.
NAMING_CONVENTIONS = {
    "exec_id": "executives.id",
    "company_id": "parties.id",
    "deal_id": "deals.crm_id",
    "profile_sources.id": "executives.id",
}
