"""Edge-case rows to append to the input tables. All are synthetic, including the malformed text."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOG_END = datetime(2025, 12, 20, 15, 30)
MIDNIGHT = datetime(2025, 12, 20)
SECOND = timedelta(seconds=1)

EDGE_CASE_DATES = [
    "1.2-2021",
    "2021-02-30",
    "29.2.2020",
    "1.2.2021 24:00",
    "1.2.2021 6:59:60",
    "2021-2-1T06:59",
    "1.2.21",
    "1.2.2021  6:59",
    "2021-02-01 06:59:30.5",
    "14.3.2021 2:30",
    "\N{EM SPACE}2021-2-1 6:5:4\n",
    "",
]
EDGE_CASE_NUMBERS = [
    "1d",
    "0x10",
    "1e999",
    ".5",
    "5.",
    "+5",
    "-0",
    "Infinity",
    "1_000",
    "2E2\t",
    "",
]
EDGE_CASE_CAUSES = [
    "",
    " ",
    "a\r\nb",
    "\r",
    "x\n",
    "#x",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "a,b",
    " é🔧 ",
    None,
]


def make_fault(asset_id, start: datetime, minutes: float = 60, **overrides) -> dict:
    """Build a raw fault row whose defaults pass every validation rule, then apply `overrides`."""
    return {
        "asset_id": asset_id,
        "asset_type": "Trafo Arızaları",
        "installed_at": "1.1.2010",
        "started_at": str(start),
        "ended_at": str(start + timedelta(minutes=minutes)),
        "duration_raw": str(minutes * 60_000),
        "cause": "WEATHER",
        "delivered_on": date(2025, 11, 1),
    } | overrides


def _make_fault_rows() -> list[dict]:
    base_time = datetime(2021, 3, 14, 1, 30)
    boundary_times = [
        anchor - timedelta(days=days) + offset * SECOND
        for anchor in (MIDNIGHT, LOG_END)
        for days in (30, 90, 180, 365, 545, 730)
        for offset in (-1, 0, 1)
    ]
    return [
        make_fault("last", LOG_END, delivered_on=date(2026, 1, 1)),
        make_fault("last", MIDNIGHT, delivered_on=date(2026, 1, 1)),
        make_fault("newcomer", base_time, delivered_on=date(2026, 1, 1)),
        *(make_fault("edges", start) for start in boundary_times),
        *(
            make_fault(f"edge{index}", start)
            for index, start in enumerate(boundary_times)
        ),
        *(
            make_fault("spaced", base_time + timedelta(days=days))
            for days in (0, 45, 90, 135)
        ),
        *(make_fault("copied", base_time, asset_type="ALL") for _ in range(40)),
        *(
            make_fault(f"date{i}", base_time + timedelta(days=9), installed_at=d)
            for i, d in enumerate(EDGE_CASE_DATES)
        ),
        *(
            make_fault(f"number{i}", base_time, kva=n, voltage_text=n[:4])
            for i, n in enumerate(EDGE_CASE_NUMBERS)
        ),
        *(
            make_fault("\N{IDEOGRAPHIC SPACE}Noted\x85", base_time, cause=cause)
            for cause in EDGE_CASE_CAUSES
        ),
        *(
            make_fault("stated", base_time, duration_raw=str(ms))
            for ms in (3_900_000, 3_900_001, 3_300_000)
        ),
        make_fault(
            "young", base_time, installed_at=str(base_time - timedelta(hours=12))
        ),
        make_fault(
            "newborn",
            base_time,
            installed_at=str(base_time),
            asset_type=" Ariza Arızaları",
        ),
        make_fault(
            "ancient",
            base_time,
            installed_at="1.1.1900",
            asset_type="Unknown",
            cause="UNKNOWN",
        ),
        make_fault("instant", base_time, minutes=0),
        make_fault("endless", base_time, minutes=5_000_000),
        make_fault("\N{THIN SPACE}", base_time),
        make_fault(
            "huge",
            base_time,
            customers=10**12,
            urban_lv=1e300,
            latitude=math.inf,
            urban_mv=math.nan,
        ),
    ]


def _make_register_rows() -> list[dict]:
    return [
        {"asset_id": "future", "installed_at": "1.1.2030", "asset_type": "Diger"},
        {"asset_id": "LAST", "installed_at": "1.1.1990", "brand": "loses"},
        {"asset_id": "cutoff", "installed_at": str(MIDNIGHT - timedelta(days=365))},
        *(
            {"asset_id": "tie", "installed_at": "1.1.1950", "brand": b}
            for b in ("b", "Z", "é", None)
        ),
        *(
            {"asset_id": "vc", "installed_at": "1.12.2025", "voltage_class": c}
            for c in "zyxwvutsrqpé "
        ),
    ]


def _make_extract_lines() -> list[dict]:
    required_headers = "Şebeke Unsuru,Sebekeye_Baglanma_Tarihi"
    outage_headers = "started at,ended at,duration time,cause code"
    files = [
        ("register", ["", "a,b,c"]),
        ("register", ["\N{BYTE ORDER MARK}"]),
        ("register", ['"cbs_id,' + required_headers, "a,b,c"]),
        ("faults", [f"ID,{required_headers},{outage_headers}", "a,b,c,d,e,f,g"]),
        (
            "register",
            [
                f'ID," cbs_id\t",{required_headers},cbs_id,a \t b',
                "A,B,Hat,1.2.2020,C,",
                ",,,,,",
            ],
        ),
        (
            "faults",
            [
                f'\N{BYTE ORDER MARK}"cbs_id",{required_headers},{outage_headers}',
                '"a,""b""", b ,"",d,e,f,"\\"',
                'a"b,b,c,d,e,f,g',
                '"a" ,b,c,d,e,f,g',
                'a,b,c,d,e,f,"g',
                "a,b,c,d,e,f,g,",
                "",
                'a,b,c,d,e,f,"' + 'long "" note, ' * 5000 + '"',
            ],
        ),
    ]
    return [
        {
            "file_id": 9000 + file_index,
            "line_no": 7 + 2 * line_index,
            "extract_kind": kind,
            "line_text": text,
        }
        for file_index, (kind, lines) in enumerate(files)
        for line_index, text in enumerate(lines)
    ]


def _make_score_rows() -> list[dict]:
    runs = [
        ("edges", "cox", MIDNIGHT, 0.3),
        ("EDGES ", "cox", MIDNIGHT, 0.4),
        ("edges", "cox", LOG_END, math.nan),
        ("edges", "boost_b", LOG_END, 1.0),
        ("copied", "forest", LOG_END, 0.0),
        ("spaced", "trial", LOG_END, 0.5),
        ("young", "cox", LOG_END, 1.5),
    ]
    return [
        dict(zip(("asset_id", "model_name", "scored_at", "pof_12m"), run))
        for run in runs
    ]


def write(source: Path, target: Path) -> str:
    """Copy the input tables from `source` to `target`, appending the edge-case rows."""
    extra_rows_by_table = {
        "raw_faults": _make_fault_rows(),
        "raw_assets": _make_register_rows(),
        "extract_lines": _make_extract_lines(),
        "model_scores": _make_score_rows(),
        "outside_pof": [
            {"cbs_id": "edges", "ariza_olasiligi": p} for p in (0.25, 0.25, 0.75, None)
        ],
        "outside_cof": [
            {"ekipman_id": "Edges", "cof_skoru": c} for c in (1.0, 3.0, 3.0, math.inf)
        ],
        "static_scores": [
            {"varlik_no": "edges", "egilim": s} for s in (1.0, 1.0, math.nan)
        ],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        numbered_rows = [
            row | {"row_no": 10**9 + index} for index, row in enumerate(rows)
        ]
        extra_table = pa.Table.from_pylist(numbered_rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target / f"{name}.parquet"
        )
    return str(target)
