"""Schemas and key constraints of the input tables.

Key constraints are not enforced on load. ``stampcard.quality`` reports violations.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table schema: ordered columns with their SQL types, and the required (non-null) columns.

    Tables that grow over time are partitioned by the UTC date of their ``dated_by`` column.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def time_columns(self) -> list[str]:
        return [
            name
            for name, sql_type in self.columns.items()
            if sql_type == "timestamp_ntz"
        ]


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``id`` of the parent table."""

    table: str
    column: str
    parent: str


CAMPAIGN = Table(
    "campaign", {"id": "bigint", "name": "string", "status": "string"}, ("id",)
)
REWARD = Table(
    "reward_campaign",
    {
        "id": "bigint",
        "reward_name": "string",
        "updated_at": "timestamp_ntz",
        "campaign_id": "bigint",
    },
    ("id", "reward_name", "updated_at"),
)
TRANSACTION = Table(
    "reward_transaction",
    {
        "id": "bigint",
        "status": "string",
        "updated_at": "timestamp_ntz",
        "reward_campaign_id": "bigint",
    },
    ("id", "status", "updated_at"),
    dated_by="updated_at",
)
MAPPING = Table(
    "campaign_reward_mapping", {"campaign_id": "bigint", "reward_id": "bigint"}
)
HTTP_LOG = Table(
    "http_log",
    {
        "event_time": "timestamp_ntz",
        "http_method": "string",
        "http_path": "string",
        "user_id": "string",
    },
    ("event_time", "http_method", "http_path", "user_id"),
    dated_by="event_time",
)
VOUCHER = Table(
    "voucher",
    {
        "voucher_id": "bigint",
        "user_id": "string",
        "user_tier": "string",
        "reward_id": "bigint",
        "reward_category": "string",
        "value_cents": "bigint",
        "issued_at": "timestamp_ntz",
        "expires_at": "timestamp_ntz",
        "redeemed_at": "timestamp_ntz",
    },
    ("voucher_id",),
)
RATING = Table(
    "reward_rating",
    {
        "user_id": "string",
        "reward_id": "bigint",
        "rating": "int",
        "rated_at": "timestamp_ntz",
    },
    ("user_id", "reward_id", "rating", "rated_at"),
)
HOTSPOT_CALL = Table(
    "hotspot_call",
    {
        "call_id": "bigint",
        "campaign_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    ("call_id",),
)
REQUEST_DELAY = Table(
    "http_log_delay",
    {**HTTP_LOG.columns, "arrived_at": "timestamp_ntz"},
    ("event_time", "arrived_at"),
)

# Landing tables for raw files, one row per line.
_LINE = {"file_name": "string", "line_no": "bigint", "line": "string"}
LOG_LINES = Table(
    "http_log_lines",
    {**_LINE, "delivered_at": "timestamp_ntz"},
    (*_LINE, "delivered_at"),
)
CATALOG_LINES = Table("catalog_csv", _LINE, tuple(_LINE))
TRANSACTION_LINES = Table("transaction_csv", _LINE, tuple(_LINE))

LOADED_TABLES = (CAMPAIGN, REWARD, TRANSACTION, MAPPING, HTTP_LOG)
LINE_TABLES = (LOG_LINES, CATALOG_LINES, TRANSACTION_LINES)
TABLES = {
    table.name: table
    for table in (
        *LOADED_TABLES,
        *LINE_TABLES,
        VOUCHER,
        RATING,
        HOTSPOT_CALL,
        REQUEST_DELAY,
    )
}

# The tables whose primary key is ``id``.
KEYED_TABLES = (CAMPAIGN, REWARD, TRANSACTION)

FOREIGN_KEYS = (
    ForeignKey(REWARD.name, "campaign_id", CAMPAIGN.name),
    ForeignKey(TRANSACTION.name, "reward_campaign_id", REWARD.name),
    ForeignKey(MAPPING.name, "campaign_id", CAMPAIGN.name),
    ForeignKey(MAPPING.name, "reward_id", REWARD.name),
)
