"""Source table schemas. Days are ``yyyyMMdd`` integers and months are ``yyyyMM`` integers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
PREMIUM = DecimalType(18, 4)
METRIC_DECIMAL = DecimalType(28, 4)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


# ``aracde`` is the area; ``partnum`` and ``teamnum`` are the agent numbers of the unit's leaders.
TEAM_FIELDS = build_schema(
    channel=TEXT, branch=TEXT, aracde=TEXT, partnum=TEXT, teamnum=TEXT
)

# ``gmbf`` is gross premium and ``bzbf`` is standard premium; both are negative in a reversal.
PREMIUM_ENTRIES_SCHEMA = build_schema(
    *build_schema(entry_id=LONG, policy_no=LONG, agntnum=TEXT),
    *TEAM_FIELDS,
    sale_day=INT,
    gmbf=PREMIUM,
    bzbf=PREMIUM,
    posted_at=TIME,
)
AGENTS_SCHEMA = build_schema(
    *build_schema(agntnum=TEXT, agntname=TEXT),
    *TEAM_FIELDS,
    agtype=TEXT,
    hire_day=INT,
    leave_day=INT,
)
AGENT_HISTORY_SCHEMA = build_schema(
    mon=INT,
    agntnum=TEXT,
    agtype=TEXT,
    branch=TEXT,
    aracde=TEXT,
    partname=TEXT,
    teamname=TEXT,
)
BRANCHES_SCHEMA = build_schema(branch=TEXT, branch_name=TEXT)
AREAS_SCHEMA = build_schema(aracde=TEXT, area_name=TEXT)
# ``last_mon`` is the value for the same period of the prior year.
KPI_SCHEMA = build_schema(
    category=TEXT,
    series=TEXT,
    branch=TEXT,
    aracde=TEXT,
    partname=TEXT,
    teamname=TEXT,
    kpi_name=TEXT,
    kpi_mon=INT,
    this_mon=METRIC_DECIMAL,
    last_mon=METRIC_DECIMAL,
    processing_time=TIME,
)
VISIT_LOG_SCHEMA = build_schema(line=TEXT)
REPORT_CATALOG_SCHEMA = build_schema(pos=LONG, line=TEXT)

TABLE_SCHEMAS = {
    "premium_entries": PREMIUM_ENTRIES_SCHEMA,
    "agents": AGENTS_SCHEMA,
    "agent_history": AGENT_HISTORY_SCHEMA,
    "branches": BRANCHES_SCHEMA,
    "areas": AREAS_SCHEMA,
    "kpi_store": KPI_SCHEMA,
    "visit_log": VISIT_LOG_SCHEMA,
    "report_catalog": REPORT_CATALOG_SCHEMA,
}
# Key column of each code-to-name lookup table.
LOOKUP_KEYS = {"agents": "agntnum", "branches": "branch", "areas": "aracde"}
