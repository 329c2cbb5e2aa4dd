"""Business constants: KPI table labels, KPI definitions and job defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

# Sales channel codes and their category labels: agency, and collection and service.
CATEGORIES = {"YX": "营销", "SZ": "收展"}
CHANNELS = tuple(CATEGORIES)
# Rollup category across all channels: individual insurance.
MERGED_CATEGORY = "个险"
# Monthly snapshots have no channel, so all supervisors are reported under this one.
SUPERVISOR_CHANNEL = "YX"
SUPERVISOR_GRADES = ("AS", "SS", "UM", "AD")

# Labels of the four organisation levels, lowest first.
TEAM = "营业组"
DEPARTMENT = "营业部"
AREA = "支公司"
BRANCH = "中支"
# Value of the branch column in company-wide total rows.
TOTAL = "合计"

# A unit's name is its leader's name plus a suffix, or a placeholder if the leader is unknown.
DEPARTMENT_SUFFIX = "部"
TEAM_SUFFIX = "组"
NO_LEADER_DEPARTMENT = "无头部"
NO_LEADER_TEAM = "无头组"

# A team is identified by codes in the sources and by display names in the KPI table.
TEAM_CODE_COLUMNS = ("branch", "aracde", "partnum", "teamnum")
CHANNEL_TEAM_KEYS = ("channel", *TEAM_CODE_COLUMNS)
UNIT_NAME_COLUMNS = ("branch", "aracde", "partname", "teamname")

# Agents whose absolute standard premium for a period exceeds this limit are excluded from KPIs.
PREMIUM_LIMIT = 10_000_000


@dataclass(frozen=True)
class Kpi:
    """A KPI: ``key`` names its columns in wide tables and ``label`` its rows in the KPI table."""

    key: str
    label: str

    def __repr__(self) -> str:
        return self.key


@dataclass(frozen=True, repr=False)
class ProductionKpi(Kpi):
    """A KPI over agents whose standard premium is between ``floor`` and ``ceiling``.

    Sums the ledger column named by ``amount``, or counts agents if ``amount`` is None.
    """

    floor: int
    amount: str | None = None
    ceiling: int = PREMIUM_LIMIT


GROSS_PREMIUM = ProductionKpi("gross_premium", "规模保费", -PREMIUM_LIMIT, "gmbf")
STANDARD_PREMIUM = ProductionKpi("standard_premium", "标准保费", -PREMIUM_LIMIT, "bzbf")
PREMIUM_KPIS = (GROSS_PREMIUM, STANDARD_PREMIUM)
# Tiers are cumulative: an agent counts in every tier whose floor they reach.
TIER_KPIS = (
    ProductionKpi("active_agents", "活动人力", 0),
    ProductionKpi("agents_1k", "千P人力", 1_000),
    ProductionKpi("agents_3k", "3千P人力", 3_000),
    ProductionKpi("agents_10k", "1万P人力", 10_000),
    ProductionKpi("agents_20k", "2万P人力", 20_000),
    ProductionKpi("agents_30k", "3万P人力", 30_000),
    ProductionKpi("agents_50k", "5万P人力", 50_000),
    ProductionKpi("agents_100k", "10万P人力", 100_000),
)
OPENING_HEADCOUNT = Kpi("opening_headcount", "月初人力")
SUPERVISORS = Kpi("supervisors", "主管人力")

TIER_FLOORS = tuple(kpi.floor for kpi in TIER_KPIS)
PRODUCTION_KPIS = (*PREMIUM_KPIS, *TIER_KPIS)
ALL_KPIS = (*PRODUCTION_KPIS, OPENING_HEADCOUNT, SUPERVISORS)

# The hour at which the first refresh of the day is scheduled.
MORNING_RUN_HOUR = 6
# Runs at or after the cutoff hour refresh only the month containing the run date minus the lag.
EVENING_CUTOFF_HOUR = 19
EVENING_LAG_DAYS = 2

# Used when the caller passes no run time. Jobs never read the clock, so runs are reproducible.
DEFAULT_RUN_TIME = datetime(2016, 12, 2, 10)
DEFAULT_EVENING_RUN_TIME = datetime(2016, 12, 2, 20)

# Field delimiter for the access log, the report catalogue and the visit counts file.
FIELD_SEPARATOR = "##"
# Log lines that match this regular expression anywhere count towards the report directory.
VISIT_PATTERN = "2015"

SectionRules = Mapping[str, Sequence[str]]
# Report directory sections, in page order, and the keywords that assign reports to them.
SECTION_RULES: SectionRules = {
    "个险报表": ("gx", "infor", "weitou"),
    "银保报表": ("bnk", "yb", "labor"),
    "综合报表": ("all_p", "all_d"),
    "内勤报表": ("_nq_", "AAA"),
    "信息技术部": ("machine",),
}
