"""Warehouse table definitions: data types, keys, length limits, defaults and allowed values.

These definitions drive the loader, the data quality reports, the table documentation and SQL validation.
"""

from dataclasses import dataclass
from datetime import date

# The extract date. Jobs use it as the default for "today" and never read the system clock.
AS_OF_DATE = date(2026, 8, 10)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    data_type: str
    max_length: int | None = None
    nullable: bool = False
    unique: bool = False
    parent: str | None = None
    default_sql: str | None = None
    allowed: tuple[str, ...] = ()

    def or_default(self, value: str) -> str:
        """Return SQL that coalesces ``value`` with the column default, if there is one."""
        return f"coalesce({value}, {self.default_sql})" if self.default_sql else value


@dataclass(frozen=True)
class Table:
    """A business table. The first field is the primary key. Feed tables may receive duplicate rows."""

    name: str
    fields: tuple[Field, ...]
    is_feed: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def columns_with_defaults(self) -> list[str]:
        """Select expressions for all columns, filling nulls where a default is declared."""
        return [
            f"{field.or_default(field.name)} AS {field.name}" for field in self.fields
        ]

    def parent_of(self, column: str) -> "Table":
        """Return the table referenced by a foreign key column."""
        return BUSINESS_TABLES[
            {field.name: field.parent for field in self.foreign_keys}[column]
        ]


STATES = Table(
    "states",
    (
        Field("state_code", "string", 2),
        Field("state_name", "string", 50),
        Field(
            "region",
            "string",
            20,
            allowed=("North", "South", "East", "West", "Central", "Northeast"),
        ),
    ),
)
BANKS = Table(
    "banks",
    (
        Field("bank_id", "bigint"),
        Field("bank_name", "string", 100),
        Field("bank_code", "string", 10, unique=True),
        Field(
            "bank_type",
            "string",
            20,
            allowed=("Public", "Private", "Payments Bank", "NBFC"),
        ),
    ),
)
MERCHANT_CATEGORIES = Table(
    "merchant_categories",
    (
        Field("category_id", "bigint"),
        Field("category_name", "string", 50),
        Field("category_group", "string", 30, allowed=("Essential", "Discretionary")),
    ),
)
USERS = Table(
    "users",
    (
        Field("user_id", "bigint"),
        Field("full_name", "string", 100),
        Field("email", "string", 120, unique=True),
        Field("phone", "string", 15),
        Field("state_code", "string", 2, parent="states"),
        Field("signup_date", "date"),
        Field("user_segment", "string", 20, allowed=("Retail", "SME", "Premium")),
        Field("is_active", "boolean", default_sql="true"),
    ),
)
MERCHANTS = Table(
    "merchants",
    (
        Field("merchant_id", "bigint"),
        Field("merchant_name", "string", 120),
        Field("category_id", "bigint", parent="merchant_categories"),
        Field("state_code", "string", 2, parent="states"),
        Field("settlement_bank_id", "bigint", parent="banks"),
        Field("onboarded_date", "date"),
        Field("is_active", "boolean", default_sql="true"),
    ),
)
CARDS = Table(
    "cards",
    (
        Field("card_id", "bigint"),
        Field("user_id", "bigint", parent="users"),
        Field("bank_id", "bigint", parent="banks"),
        Field("card_type", "string", 10, allowed=("CREDIT", "DEBIT")),
        Field(
            "card_network",
            "string",
            15,
            allowed=("VISA", "MASTERCARD", "RUPAY", "AMEX"),
        ),
        Field("issued_date", "date"),
        Field("is_active", "boolean", default_sql="true"),
    ),
)
PAYMENTS = Table(
    "payments",
    (
        Field("transaction_id", "bigint"),
        Field("user_id", "bigint", parent="users"),
        Field("card_id", "bigint", nullable=True, parent="cards"),
        Field("merchant_id", "bigint", parent="merchants"),
        Field("state_code", "string", 2, parent="states"),
        Field("amount", "decimal(12,2)"),
        Field("currency", "string", 3, default_sql="'INR'"),
        Field(
            "transaction_type", "string", 10, allowed=("UPI", "CARD", "NEFT", "IMPS")
        ),
        Field("status", "string", 10, allowed=("SUCCESS", "FAILED", "PENDING")),
        Field("transaction_ts", "timestamp_ntz"),
    ),
    is_feed=True,
)
DISPUTES = Table(
    "disputes",
    (
        Field("dispute_id", "bigint"),
        Field("transaction_id", "bigint", parent="payments"),
        Field("reason", "string", 50),
        Field("status", "string", 15, allowed=("OPEN", "RESOLVED", "REJECTED")),
        Field("opened_date", "date"),
        Field("resolved_date", "date", nullable=True),
    ),
    is_feed=True,
)

# In dependency order: parent tables precede the tables that reference them.
BUSINESS_TABLES = {
    table.name: table
    for table in (
        STATES,
        BANKS,
        MERCHANT_CATEGORIES,
        USERS,
        MERCHANTS,
        CARDS,
        PAYMENTS,
        DISPUTES,
    )
}

_TOKEN_USAGE_TYPE = "array<struct<provider:string,model:string,call_name:string,input_tokens:int,output_tokens:int>>"
_RESULT_TYPE = "array<array<struct<col_name:string,kind:string,val:string>>>"

SCHEMAS = {
    **{name: table.schema for name, table in BUSINESS_TABLES.items()},
    "file_lines": "file_id bigint, file_name string, line_no bigint, line_text string, written_ts timestamp_ntz",
    "context_docs": "doc_id bigint, doc_type string, title string, body string, related_tables array<string>",
    "chat_requests": f"""
        request_id bigint, conversation_id string, request_ts timestamp_ntz, request_type string, question string,
        attempts array<struct<model_reply:string,db_error:string>>, failure_reason string, crash_error string,
        fetched_rows int, explanation string, token_usage {_TOKEN_USAGE_TYPE}""",
    "eval_records": f"""
        item_id bigint, run_label string, provider string, top_k int, category string, question string,
        depends_on bigint, expected_reject boolean, expected_titles array<string>, gold_sql string,
        gold_rows {_RESULT_TYPE}, agent_failed boolean, crash_error string, agent_sql string, agent_rows {_RESULT_TYPE},
        retrieved_titles array<string>, retry_count int, latency_ms double, token_usage {_TOKEN_USAGE_TYPE}""",
    "model_replies": "reply_id bigint, question string, attempt_no int, model_reply string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Deduplication keys for each feed. Rows with the same values in these columns are duplicates.
FEED_KEYS = {
    **{name: (table.key,) for name, table in BUSINESS_TABLES.items() if table.is_feed},
    "file_lines": ("file_id", "line_no"),
    "chat_requests": ("request_id",),
    "eval_records": ("run_label", "item_id"),
}
