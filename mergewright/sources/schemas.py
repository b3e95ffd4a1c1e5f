"""Schemas for the marketplace tables. Jobs always read with these instead of inferring a schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

DEFAULT_DIMENSIONS = 32


def get_embedding_dimensions(spark: SparkSession) -> int:
    """How many numbers a usable embedding has: the setting ``spark.mergewright.embeddingDimensions``."""
    return int(
        spark.conf.get("spark.mergewright.embeddingDimensions", str(DEFAULT_DIMENSIONS))
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition, including database metadata that Parquet cannot express.

    `columns` is a DDL string. `serial` names the auto-increment column, populated from a key counter.
    `defaults` maps columns to JSON-compatible literals, or to ``{"sql": expression}``; both are cast to
    the column's type.
    `parents` names the tables referenced by this table's foreign keys.
    """

    name: str
    columns: str
    serial: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    parents: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns) if self.columns else StructType()

    def with_columns_of(self, source_schema: StructType) -> "TableSpec":
        """Return a copy with the columns of `source_schema`, keeping the declared types of known columns."""
        declared_columns = {column.name: column for column in self.schema}
        resolved_schema = StructType(
            [declared_columns.get(column.name, column) for column in source_schema]
        )
        return replace(
            self,
            columns=resolved_schema.toDDL(),
            serial=self.serial if self.serial in source_schema.names else None,
        )


_SPECS = (
    TableSpec(
        "executives",
        """id bigint, name string, email string, document string, status string, chair string,
        job_title string, industries_experience string, main_companies string, resume_experience string,
        important_cases string, embedding array<float>, enrichment_status string, is_deleted boolean,
        quality_score decimal(5,2), all_job_titles array<string>, enrichment_meta string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
    ),
    TableSpec(
        "profile_sources",
        """id string, source_table string, enrichment_status string, is_deleted boolean,
        quality_score decimal(5,2), all_job_titles array<string>, enrichment_meta string,
        vectorization_status string, attractiveness_score double, resume_combined string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    ),
    TableSpec(
        "deals",
        """id bigint, crm_id bigint, title string, status string, amount decimal(15,2), org_name string,
        org_document string, person_name string, person_email string, person_phone string,
        person_role string, source_name string, activities_count int, notes string, raw_payload string,
        created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz""",
        serial="id",
    ),
    TableSpec(
        "deal_versions",
        """id bigint, deal_id bigint, version int, is_active boolean, exec_id string, person_role string,
        notes string, files string, origin string, utm_source string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
    ),
    TableSpec(
        "page_views",
        """id bigint, exec_id bigint, company_id bigint, path string, user_agent string, cookie_id string,
        event_at timestamp_ntz, created_at timestamp_ntz""",
        serial="id",
    ),
    TableSpec(
        "audit_log",
        """id bigint, item_type string, item_id bigint, event string, whodunnit string,
        object_changes string, created_at timestamp_ntz""",
        serial="id",
    ),
    TableSpec(
        "parties",
        """id bigint, party_uuid string, kind string, name string, document string, status string,
        parent_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
        parents=("parties",),
    ),
    TableSpec(
        "service_contracts",
        """id bigint, contract_uuid string, status string, periodicity string, start_date date,
        end_date date, total_value decimal(12,2), recurring_value decimal(12,2), customer_uuid string,
        customer_name string, raw_payload string, created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
        parents=("parties",),
    ),
    TableSpec(
        "invoices",
        """id bigint, invoice_uuid string, status string, issue_date date, accrual_date date,
        amount decimal(15,2), customer_uuid string, contract_uuid string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
        parents=("parties", "service_contracts"),
    ),
    TableSpec(
        "ledger_entries",
        """id bigint, entry_uuid string, kind string, status string, party_uuid string,
        category_uuid string, category_name string, amount decimal(15,2), accrual_date date, due_date date,
        description string, raw_payload string, created_at timestamp_ntz, updated_at timestamp_ntz""",
        serial="id",
        parents=("parties",),
    ),
    TableSpec(
        "db_catalog",
        """db_id bigint, area string, object_kind string, object_name string, column_name string,
        data_type string, is_key boolean, references_table string, counter_value bigint, max_key bigint,
        acl array<struct<grantee: string, privilege: string>>""",
    ),
    TableSpec(
        "db_sessions",
        """db_id bigint, captured_at timestamp_ntz, pid int, role_name string, application string,
        backend_type string, state string, backend_start timestamp_ntz, query_start timestamp_ntz,
        query_text string, exec_ms decimal(12,3), row_count bigint,
        locks array<struct<lock_type: string, relation: string, mode: string, granted: boolean>>,
        blockers array<int>""",
    ),
    TableSpec(
        "job_openings",
        """opening_id bigint, title string, chair string, industry string, embedding array<float>,
        hired_exec_id bigint, created_at timestamp_ntz""",
        serial="opening_id",
    ),
)

TABLES = {spec.name: spec for spec in _SPECS}
