"""Generate small source tables with many edge-case values. All data is synthetic."""

import random
from datetime import datetime, timedelta

from fieldtally.config import ALL_KPIS
from tests.support import make_agent, catalog, make_entry, make_kpi_row, log

AGENT_IDS = [f"{n:03d}" for n in range(40)] + ["", "😀", "～"]
NAMES = [None, "", "  ", " 张三 ", "张三", "李四　", "𠮷田", "O'Neil\\"]
CHANNELS = ["YX"] * 6 + ["SZ"] * 4 + ["DX", "yx", "", None]
BRANCHES = ["B1"] * 5 + ["B2", "B3", "B1 ", "", None]
AREAS = ["R1"] * 6 + ["R2", "R3", "gone", None]
LEADERS = ["000"] * 4 + ["001", "002", "003", "gone", "", None]
GRADES = ["AS", "SS", "UM", "AD", "FA", "as", "", None]
DAYS = [
    *(
        20141215,
        20150101,
        20150228,
        20150229,
        20150301,
        20151130,
        20151201,
        20151202,
        20151231,
    ),
    *(
        20160101,
        20160229,
        20160231,
        20160301,
        20160901,
        20161001,
        20161101,
        20161202,
        20161231,
    ),
    *(
        20151301,
        20160015,
        20160400,
        20160732,
        20170101,
        201601,
        0,
        -1,
        2**31 - 1,
        -(2**31),
        None,
    ),
]
AMOUNTS = [
    *(
        0,
        "0.0001",
        "999.9999",
        1000,
        -1000,
        2000,
        3000,
        -3000,
        10_000,
        50_000,
        100_000,
        None,
    )
    * 4,
    *(
        10_000_000,
        -10_000_000,
        "10000000.0001",
        "99999999999999.9999",
        "-99999999999999.9999",
    ),
]
POSTING_TIMES = [
    datetime(2015, 3, 2, 23, 59, 59, 999_999),
    datetime(2015, 3, 3),
    datetime(2016, 1, 2, 12),
    datetime(2016, 1, 3),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 11, 6, 1, 30),
    datetime(2016, 12, 1, 10),
    datetime(2016, 12, 2),
]
TIMESTAMPS = [
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 12, 2, 5, 59, 59, 999_999),
    datetime(2016, 12, 2, 6),
    datetime(2016, 12, 2, 7),
]
REPORTS = [
    "gx_a",
    "gx_infor_b",
    "bnk_2015",
    "GX_c",
    "allxp",
    "机 &*~_nq_",
    " gx_a",
    "gx_a\t",
    "😀",
]
# Hours near a year boundary, both DST transitions and the limits of the datetime range.
VISIT_HOURS = [
    datetime(2015, 3, 8, 1),
    datetime(2015, 11, 1, 0),
    datetime(2015, 12, 31, 22),
    datetime(2016, 3, 13, 1),
    datetime(2016, 6, 30, 22),
    datetime(1, 1, 1, 1),
    datetime(9999, 12, 31, 12),
]
MALFORMED_LINES = [
    "",
    "2015",
    "##",
    "####",
    "#####2015",
    "gx_a##u1",
    "  ##u1##2015-01-01 00:00:00",
    "gx_a##u1##2015-02-30 00:00:00",
    "gx_a##u1##2015-01-01 24:00:00",
    "gx_a##u1##2015-01-01 23:59:60",
    "gx_a##u1##0000-01-01 00:00:00",
    "gx_a##u1##2015-1-1 00:00:00",
    "gx_a##u1##2015-01-01T00:00:00",
    "gx_a##u1## 2015-01-01 00:00:00",
    "gx_a##u1##2015-01-01 00:00:00\r",
    "gx_a##u1###2015-01-01 00:00:00",
    "gx_a##u1##２０１５-01-01 00:00:00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "premium_entries": _generate_ledger(rng),
        "agents": _generate_roster(rng),
        "agent_history": _generate_snapshots(rng),
        "branches": [
            {"branch": code, "branch_name": name}
            for code, name in {"B1": " 北 ", "B2": "北", "B3": None, "": " "}.items()
        ],
        "areas": [
            {"aracde": code, "area_name": name}
            for code, name in {"R1": "城  ", "R2": "城", "R3": None}.items()
        ],
        "kpi_store": _generate_kpi_rows(rng),
        "visit_log": _generate_log_lines(rng),
        "report_catalog": catalog(
            "gx_a  ##<b>R&amp;D</b> \"x\" 'y' 100%s",
            "gx_infor_b##新人 清单##ignored machine",
            "gx_infor_b##新人 清单##ignored machine",
            "bnk_2015",
            "GX_c##plain",
            "GX_c###yb",
            "allxp##无",
            "机 &*~_nq_##考勤",
            "AAA_unused##闲置",
            "",
        ),
    }


def _generate_team(rng: random.Random) -> dict:
    values_by_column = {
        "channel": CHANNELS,
        "branch": BRANCHES,
        "aracde": AREAS,
        "partnum": LEADERS,
    }
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_ledger(rng: random.Random) -> list[dict]:
    entries = [
        make_entry(
            rng.choice(DAYS),
            rng.choice(AMOUNTS),
            gmbf=rng.choice(AMOUNTS),
            policy_no=rng.choice([None, *range(300)]),
            agntnum=rng.choice([None, "gone", *AGENT_IDS[:4] * 12, *AGENT_IDS]),
            teamnum=rng.choice(LEADERS * 20 + AGENT_IDS),
            posted_at=rng.choice(POSTING_TIMES),
            **_generate_team(rng),
        )
        for _ in range(1200)
    ]
    return rng.sample(entries + rng.choices(entries, k=100), 1300)


def _generate_roster(rng: random.Random) -> list[dict]:
    return [
        make_agent(
            agent_id,
            rng.choice(NAMES),
            teamnum=rng.choice([agent_id, None, *AGENT_IDS]),
            agtype=rng.choice(GRADES),
            hire_day=rng.choice(DAYS),
            leave_day=rng.choice([None] * 20 + DAYS),
            **_generate_team(rng),
        )
        for agent_id in AGENT_IDS
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    months = [
        201312,
        201412,
        201511,
        201512,
        201513,
        201601,
        201602,
        201612,
        201701,
        0,
        20160101,
    ]
    return [
        {
            "mon": rng.choice(months),
            "agntnum": rng.choice([None, *AGENT_IDS[:20]]),
            "agtype": rng.choice(["AS"] * 16 + GRADES),
            "branch": rng.choice(["B1"] * 20 + BRANCHES),
            "aracde": rng.choice(["R1"] * 20 + AREAS),
            "partname": rng.choice(["张三部"] * 20 + [None, "", "张三部 "]),
            "teamname": rng.choice([None] * 10 + ["😀", "～"]),
        }
        for _ in range(400)
    ]


def _generate_kpi_rows(rng: random.Random) -> list[dict]:
    periods = [201412, 201512, 201601, 201611, 201612, 20161201, 20161202, 2016120, -5]
    rows = [
        make_kpi_row(
            rng.choice(periods),
            rng.choice([None, 0, 1, 2, "-3.0001", "100000000000000000000.5"]),
            rng.choice([None, 0, 1, -1]),
            category=rng.choice(
                ["营销"] * 6 + ["收展", "收展", "个险", "银保", "营销 "]
            ),
            series=rng.choice(["营业组"] * 8 + ["营业部", "支公司", "中支", "?"]),
            branch=rng.choice(["北"] * 6 + ["合计", "", None]),
            aracde=rng.choice(["城"] * 4 + ["", None]),
            partname=rng.choice(["张三部"] * 4 + ["无头部", "", None]),
            teamname=rng.choice(["𠮷田组 "] * 4 + ["无头组", "", None]),
            kpi_name=rng.choice([kpi.label for kpi in ALL_KPIS] + ["it's"]),
            processing_time=rng.choice(TIMESTAMPS),
        )
        for _ in range(900)
    ]
    return rows + rows[:40]


def _generate_log_lines(rng: random.Random) -> list[dict]:
    def generate_visit_line() -> str:
        time_offset = timedelta(
            seconds=1800 * rng.randrange(8) + rng.choice([0, 0, 1, 900])
        )
        report = rng.choice(REPORTS) + rng.choice(["", "  "])
        viewer = rng.choice(["u1", "u1", "u2", "U1", "#u", " ", ""])
        params = rng.choice(
            ["", "##", "##y=2015", "##a##b", "###", '##"\\', "##" + "长" * 9000]
        )
        return f"{report}##{viewer}##{rng.choice(VISIT_HOURS) + time_offset}{params}"

    lines = [generate_visit_line() for _ in range(400)] + MALFORMED_LINES
    return log(*rng.sample(lines + lines[-40:], len(lines) + 40))
