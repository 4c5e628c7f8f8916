"""Operations warehouse jobs that write: dimension loads, batch loads, full setup.

Each job builds its tables in a fresh namespace under the shared work folder
(``spark.checkpoint.dir``), so runs never collide, and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.dates import build_calendar
from martlet.plans.loading import Namespace, load_batches, load_calendar, load_dimension
from martlet.plans.operations import incident_parents, ticket_parents
from martlet.schemas import DIM_AGENT, DIM_SERVICE, DIM_TEAM, FACT_INCIDENTS, FACT_TICKETS, OPERATIONS_SPECS
from martlet.session import work_dir
from martlet.sources.tables import read_table

REPORT_END = dt.date(2025, 12, 31)
REPORT_DAYS = 731


def fresh_namespace(spark: SparkSession, purpose: str) -> Namespace:
    """A new, empty namespace in its own folder under the shared work folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    return Namespace(spark, name, work_dir(spark, name))


def load_service_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Load the service list into an empty dim_service; the rows written (empty if rejected)."""
    ns = fresh_namespace(spark, "ops")
    ns.create(DIM_SERVICE)
    load_dimension(ns, DIM_SERVICE, read_table(spark, folder, "service_catalog"))
    return ns.table("dim_service")


def load_team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Load the team list into an empty dim_team; the rows written (empty if rejected)."""
    ns = fresh_namespace(spark, "ops")
    ns.create(DIM_TEAM)
    load_dimension(ns, DIM_TEAM, read_table(spark, folder, "team_roster"))
    return ns.table("dim_team")


def _agent_load(ns: Namespace, spark: SparkSession, folder: str) -> DataFrame:
    teams = read_table(spark, folder, "team_roster").select("seq")
    return load_dimension(ns, DIM_AGENT, read_table(spark, folder, "agent_roster"),
                          parents={"team_id": teams}, date_columns=("hire_date",))


def load_agent_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Load the agent roster into an empty dim_agent, all or nothing; the outcome row."""
    ns = fresh_namespace(spark, "ops")
    ns.create(DIM_AGENT)
    return _agent_load(ns, spark, folder)


def load_ticket_batches(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Validate ticket batches and append the accepted ones to fact_tickets; one row per batch."""
    ns = fresh_namespace(spark, "ops")
    ns.create(FACT_TICKETS)
    ns.create_ledger()
    parents = ticket_parents(spark, folder, build_calendar(spark, end, days))
    return load_batches(ns, FACT_TICKETS, read_table(spark, folder, "raw_tickets"), parents)


def load_incident_batches(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Validate incident batches and append the accepted ones to fact_incidents; one row per batch."""
    ns = fresh_namespace(spark, "ops")
    ns.create(FACT_INCIDENTS)
    ns.create_ledger()
    parents = incident_parents(spark, folder, build_calendar(spark, end, days))
    return load_batches(ns, FACT_INCIDENTS, read_table(spark, folder, "raw_incidents"), parents)


def setup_operations_warehouse(ns: Namespace, spark: SparkSession, folder: str, end=REPORT_END,
                               days: int = REPORT_DAYS) -> DataFrame:
    """Create the six tables, load the three lists, the calendar, then ticket and incident batches.

    A rejected step does not stop later ones. Table creation is idempotent,
    the calendar is replaced, dimension loads append, and batch loads skip
    batches already applied. Returns the row count of each table.
    """
    ns.create_all()
    cal = build_calendar(spark, end, days)
    # The three lists and the calendar go to separate tables, so they load side
    # by side; the fact loads share the load ledger and run one after another.
    steps = [lambda: load_dimension(ns, DIM_SERVICE, read_table(spark, folder, "service_catalog")),
             lambda: load_dimension(ns, DIM_TEAM, read_table(spark, folder, "team_roster")),
             lambda: _agent_load(ns, spark, folder),
             lambda: load_calendar(ns, cal)]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
    load_batches(ns, FACT_TICKETS, read_table(spark, folder, "raw_tickets"), ticket_parents(spark, folder, cal))
    load_batches(ns, FACT_INCIDENTS, read_table(spark, folder, "raw_incidents"),
                 incident_parents(spark, folder, cal))
    return ns.row_counts([s.name for s in OPERATIONS_SPECS])


def operations_warehouse_setup(spark: SparkSession, folder: str, end=REPORT_END, days: int = REPORT_DAYS) -> DataFrame:
    """Set up the operations star end to end in a fresh namespace; rows per table."""
    return setup_operations_warehouse(fresh_namespace(spark, "ops"), spark, folder, end, days)
