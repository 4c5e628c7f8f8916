"""Declared tables: column types, keys, lengths, defaults and value sets.

Each :class:`TableSpec` describes one warehouse table the way the database
declares it. Loaders cast raw input to these types, and the constraint
checks read keys, required columns, lengths and references from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Column:
    name: str
    type: str                       # Spark SQL type name
    nullable: bool = False
    max_length: int | None = None   # VARCHAR(n): at most n characters
    default: object = None          # value for an omitted column
    has_default: bool = False
    generated: bool = False         # surrogate key numbered by the loader


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: dict = field(default_factory=dict)   # column -> ("in", values) | ("between", lo, hi)
    aliases: dict = field(default_factory=dict)   # other input name -> column name

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def _c(name, type_, **kw) -> Column:
    return Column(name, type_, **kw)


DIM_DATE = TableSpec(
    "dim_date",
    (
        _c("date_key", "int"), _c("date_value", "date"), _c("year", "int"), _c("month", "int"),
        _c("month_name", "string", max_length=15), _c("week_of_year", "int"),
        _c("day_of_week", "int"), _c("day_name", "string", max_length=15),
    ),
    primary_key="date_key",
    domains={"day_of_week": ("between", 1, 7)},
)

DIM_SERVICE = TableSpec(
    "dim_service",
    (
        _c("service_id", "int", generated=True),
        _c("service_name", "string", max_length=50),
        _c("service_category", "string", max_length=50),
    ),
    primary_key="service_id",
)

DIM_TEAM = TableSpec(
    "dim_team",
    (
        _c("team_id", "int", generated=True),
        _c("team_name", "string", max_length=50),
        _c("region", "string", max_length=30),
    ),
    primary_key="team_id",
)

DIM_AGENT = TableSpec(
    "dim_agent",
    (
        _c("agent_id", "int", generated=True),
        _c("agent_name", "string", max_length=60),
        _c("team_id", "int"),
        _c("hire_date", "date"),
    ),
    primary_key="agent_id",
    foreign_keys=(ForeignKey("team_id", "dim_team", "team_id"),),
)

FACT_TICKETS = TableSpec(
    "fact_tickets",
    (
        _c("ticket_id", "bigint"),
        _c("date_key", "int"),
        _c("service_id", "int"),
        _c("team_id", "int"),
        _c("agent_id", "int"),
        _c("priority", "string", max_length=10),
        _c("status", "string", max_length=15),
        _c("created_ts", "timestamp_ntz"),
        _c("resolved_ts", "timestamp_ntz", nullable=True),
        _c("resolution_minutes", "int", nullable=True),
        _c("reopened_flag", "tinyint", default=0, has_default=True),
        _c("csat_score", "tinyint", nullable=True),
    ),
    primary_key="ticket_id",
    foreign_keys=(
        ForeignKey("date_key", "dim_date", "date_key"),
        ForeignKey("service_id", "dim_service", "service_id"),
        ForeignKey("team_id", "dim_team", "team_id"),
        ForeignKey("agent_id", "dim_agent", "agent_id"),
    ),
    # Value sets the schema documents in comments only: reported, never enforced.
    domains={
        "priority": ("in", ("Low", "Med", "High", "Critical")),
        "status": ("in", ("Open", "Resolved")),
        "csat_score": ("between", 1, 5),
    },
)

FACT_INCIDENTS = TableSpec(
    "fact_incidents",
    (
        _c("incident_id", "bigint"),
        _c("date_key", "int"),
        _c("service_id", "int"),
        _c("team_id", "int"),
        _c("severity", "string", max_length=10),
        _c("duration_minutes", "int"),
        _c("customers_affected", "int"),
        _c("sla_met", "tinyint"),
    ),
    primary_key="incident_id",
    foreign_keys=(
        ForeignKey("date_key", "dim_date", "date_key"),
        ForeignKey("service_id", "dim_service", "service_id"),
        ForeignKey("team_id", "dim_team", "team_id"),
    ),
    domains={
        "severity": ("in", ("Sev1", "Sev2", "Sev3", "Sev4")),
        "sla_met": ("in", (0, 1)),
    },
)

# Commerce star: inferred from the KPI queries; money is decimal(18,2).
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _c("customer_id", "bigint"), _c("customer_name", "string", nullable=True), _c("email", "string", nullable=True),
        _c("country", "string", nullable=True), _c("created_at", "timestamp_ntz", nullable=True),
    ),
    primary_key="customer_id",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        _c("product_id", "bigint"), _c("product_name", "string", nullable=True), _c("category", "string", nullable=True),
        _c("list_price", "decimal(18,2)", nullable=True),
    ),
    primary_key="product_id",
)

FACT_LOGIN = TableSpec(
    "fact_login",
    (
        _c("customer_id", "bigint", nullable=True), _c("date_key", "int", nullable=True), _c("login_ts", "timestamp_ntz"),
        _c("channel", "string", nullable=True), _c("ingested_at", "timestamp_ntz"),
    ),
    foreign_keys=(ForeignKey("customer_id", "dim_customer", "customer_id"), ForeignKey("date_key", "dim_date", "date_key")),
)

FACT_ORDER = TableSpec(
    "fact_order",
    (
        _c("order_id", "bigint"), _c("customer_id", "bigint", nullable=True),
        _c("date_key", "int", nullable=True), _c("status", "string", nullable=True),
        _c("subtotal", "decimal(18,2)", nullable=True), _c("tax", "decimal(18,2)", nullable=True),
        _c("shipping", "decimal(18,2)", nullable=True),
        _c("total_amount", "decimal(18,2)", nullable=True),
        _c("updated_at", "timestamp_ntz"),
    ),
    foreign_keys=(ForeignKey("customer_id", "dim_customer", "customer_id"), ForeignKey("date_key", "dim_date", "date_key")),
    aliases={"total": "total_amount"},
)

FACT_ORDER_ITEM = TableSpec(
    "fact_order_item",
    (
        _c("order_id", "bigint", nullable=True), _c("line_number", "int"),
        _c("product_id", "bigint"), _c("quantity", "int"),
        _c("unit_price", "decimal(18,2)", nullable=True),
        _c("line_total", "decimal(18,2)", nullable=True),
    ),
    foreign_keys=(ForeignKey("order_id", "fact_order", "order_id"), ForeignKey("product_id", "dim_product", "product_id")),
    aliases={"qty": "quantity"},
)

OPERATIONS_SPECS = (DIM_DATE, DIM_SERVICE, DIM_TEAM, DIM_AGENT, FACT_TICKETS, FACT_INCIDENTS)
COMMERCE_SPECS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, FACT_ORDER_ITEM, FACT_LOGIN)
SPECS = {s.name: s for s in OPERATIONS_SPECS + COMMERCE_SPECS}


def resolve_aliases(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename alternative input column names (e.g. ``total``, ``qty``) to the declared ones."""
    for alias, name in spec.aliases.items():
        if alias in df.columns and name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    return df
