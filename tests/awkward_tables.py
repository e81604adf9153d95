"""Small synthetic input tables that cover edge cases and data quality problems.

They include nulls in every column, duplicate rows, ids reused across tenants and beyond 32 bits,
sentinel dates, reversed date ranges, non-midnight timestamps, an inconsistent calendar, NaN in
the bands, a hot key, and deliberately malformed file lines.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from slotbook import schemas
from slotbook.sources.exports import EXPORT_HEADERS
from tests.support import BAND_HEADER, BANDS, make_arrow_table, calendar_row

TENANTS = ["Nord", "Nord", "Crèche Été", 'a;"b"\nc', "é" * 40, ""]
NAN = float("nan")
FIRST_DAY = datetime(2023, 11, 20)
SPAN_DAYS = 125

EDGE_CASE_BANDS = [
    *BANDS,
    (3.0, 5.0, 0.5),
    (0.5, 3.0, None),
    (9.0, 10.0, 0.125),
    (-9.0, 0.0, 1.005),
    (12.01, None, 1.25),
    (11.0, NAN, 2.0),
    (NAN, 1.0, 2.0),
    (23.0, float("inf"), NAN),
    (6.0, 5.0, 3.0),
]

BAND_FILES = {
    "plain.csv": [BAND_HEADER.strip(), "0.25;4;0.5", "", "4;13;1.005", "4;13;", ";;"],
    "reordered.csv": [
        "Correspondance ETP;MinDailyHour;MaxDailyHour",
        "9.994;-1;0",
        "0.3;2;1",
    ],
    "unmatched.csv": [BAND_HEADER.strip(), "100;200;1"],
    "comma.csv": [BAND_HEADER.strip(), "1;2;10", "0,5;3;1"],
    "padded.csv": [BAND_HEADER.strip(), "1; 2;1"],
    "overflow.csv": [BAND_HEADER.strip(), "1;2;1", "2;3;-9.995"],
    "ragged.csv": [BAND_HEADER.strip(), "x;2;1", "1;2", "1;2;3;4"],
    "bare.csv": [BAND_HEADER.strip(), ""],
    "twice.csv": ["MinDailyHour;MinDailyHour;Correspondance ETP"],
    "blank.csv": ["", BAND_HEADER.strip(), "1;2;1"],
}

VALID_FIELDS = {
    schemas.ID: ["7", "-3", "007", "9223372036854775807", '"12"', ""],
    schemas.INT: ["1", "2", "5", "0", ""],
    schemas.DOUBLE: ["3", "7.25", "8.000000", "-2.5", "9.5", ""],
    schemas.TIME: [
        "2024-01-01 00:00:00",
        "2024-01-20 08:00:00",
        "2024-03-10 02:30:00",
        '""',
    ],
    schemas.TEXT: ["Est", " pad ", '"a;""b"""', '""""', "é" * 40, "x" * 41, ""],
}
MALFORMED_FIELDS = [
    "7,5",
    " 1",
    "+1",
    "1e3",
    "1.",
    "sept",
    "2147483648",
    "9223372036854775808",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01",
    '"open',
    'mid"dle',
    '"shut"x',
    "a;b",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.placements = [
            (self.big(n), self.pick(TENANTS)) for n in [*range(40), *range(5)]
        ]
        self.keys = [
            (self.big(n % 110), *self.pick(self.placements)) for n in range(130)
        ]

    @staticmethod
    def big(base_id: int) -> int:
        return base_id + 2**40 if base_id % 3 == 0 else base_id

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def misspelt(self, tenant: str) -> str:
        corrupt = self.sometimes(0.05) and len(tenant) < 40
        return (
            self.pick([tenant.upper(), tenant + " ", " " + tenant])
            if corrupt
            else tenant
        )

    def period(self, max_days: int) -> tuple[datetime, datetime | None]:
        start = FIRST_DAY + timedelta(days=self.random.randrange(SPAN_DAYS))
        end = start + timedelta(days=self.random.randrange(-3, max_days))
        bounds = [
            ts + timedelta(hours=self.pick([0, 0, 0, 8, 13.5001]))
            for ts in (start, end)
        ]
        return (
            datetime(1900, 1, 1) if self.sometimes(0.05) else bounds[0],
            (
                self.pick([None, None, datetime(9999, 12, 31)])
                if self.sometimes(0.2)
                else bounds[1]
            ),
        )

    def dirty(self, rows: list[tuple], never_null: int = 0) -> list[tuple]:
        with_nulls = [
            tuple(
                None if i >= never_null and self.sometimes(0.03) else v
                for i, v in enumerate(row)
            )
            for row in rows
        ]
        with_duplicates = with_nulls + [
            row for row in with_nulls if self.sometimes(0.08)
        ]
        return self.random.sample(with_duplicates, len(with_duplicates))

    def slot(self, key: int, tenant: str) -> tuple:
        start = self.pick([0, 450, 480, 480, 510, 660, 781, 900, -30])
        duration = self.pick([180, 180, 120, 301, 435, 480, 540, 29, 1, 0, -420, 1440])
        minutes = (
            (-(2**31), 2**31 - 1)
            if self.sometimes(0.005)
            else (start, start + duration)
        )
        return (
            key,
            self.misspelt(tenant),
            self.pick([*range(1, 8), 1, 2, 0, 8, 65]),
            *minutes,
        )

    def calendar(self) -> list[tuple]:
        days = [
            FIRST_DAY + timedelta(days=n)
            for n in range(SPAN_DAYS)
            if not self.sometimes(0.04)
        ]
        rows = [
            calendar_row(day + timedelta(hours=12 * self.sometimes(0.05)))
            for day in days
        ]
        duplicate_days = [
            (
                day + timedelta(hours=self.pick([0, 12])),
                1,
                self.pick(["LUNDI", "lundi", "MARDI "]),
            )
            for day in self.random.sample(days, 15)
        ]
        return [*rows, *duplicate_days, calendar_row(datetime(2022, 12, 5))]

    def history(self) -> list[tuple]:
        runs = [
            date(2023, 12, 20),
            date(2023, 12, 29),
            *(date(2024, 1, d) for d in (25, 26, 31)),
        ]
        facts = [
            (
                date(2024, 1, 24) + timedelta(days=self.random.randrange(10)),
                self.random.randint(1, 7),
                self.pick(TENANTS),
                self.big(self.random.randrange(25)),
                self.big(self.random.randrange(8)),
                self.pick([Decimal("0.25"), Decimal("1.00")]),
            )
            for _ in range(120)
        ]
        sample_rates = {
            **dict.fromkeys(runs, 0.85),
            date(2024, 2, 1): 0.3,
            date(2024, 2, 3): 0.03,
        }
        return [
            (*f, run)
            for run, rate in sample_rates.items()
            for f in facts
            if self.sometimes(rate)
        ]

    def change(self, change_id: int) -> tuple:
        key, placement, tenant = (
            self.keys[0] if self.sometimes(0.3) else self.pick(self.keys)
        )
        event_ts = datetime(2024, 2, 1) + timedelta(
            minutes=30 * self.random.randrange(150)
        )
        arrival_ts = event_ts + timedelta(minutes=self.pick([0, 1, 60, 61, 3000]))
        op = self.pick("UUUIDd")
        if op == "D":
            return (
                change_id,
                op,
                event_ts,
                arrival_ts,
                key,
                None,
                None,
                tenant,
                None,
                None,
            )
        return (
            change_id,
            op,
            event_ts,
            arrival_ts,
            key + (op == "I"),
            2,
            placement,
            tenant,
            *self.period(30),
        )

    def export(self, header: list[str]) -> list[str]:
        dtypes = [
            schemas.EXTRACT[EXPORT_HEADERS.get(n, "source_db")].dataType for n in header
        ]
        lines = [
            ";".join(
                self.pick(
                    MALFORMED_FIELDS if self.sometimes(0.02) else VALID_FIELDS[dtype]
                )
                for dtype in dtypes
            )
            for _ in range(60)
        ]
        return [
            ";".join(header),
            *lines,
            "",
            " ",
            lines[0],
            ";".join(header),
            lines[1][:-9],
        ]

    def exports(self) -> dict[str, list[str]]:
        columns = list(EXPORT_HEADERS)
        return {
            "plain.csv": self.export(columns),
            "re ordered+100%.csv": self.export(
                self.random.sample(columns, len(columns))
            ),
            "été.csv": self.export([*columns[2:], "Note", "DayNumber", "personid"]),
            "_north.csv": ["PersonID;Database", "3;a\rb", "x;"],
            ".x.csv": ["Database", "ends in\r"],
            "header only.csv": [";".join(columns)],
            "text.csv": ['"Database"', "Est", '"Database"', '"Database"'],
        }

    def tables(self) -> dict[str, list[tuple]]:
        names = ["Zola", " zola", "École", "x" * 2500]
        staging_tables = {
            "schools": [
                (self.big(n % 8), f"S{n}", self.pick(names), self.pick(TENANTS))
                for n in range(14)
            ],
            "child_school": [
                (
                    p,
                    self.big(self.random.randrange(25)),
                    self.big(self.random.randrange(9)),
                )
                for p, _ in self.placements[2:]
            ],
            "type_codes": [(p, self.misspelt(t)) for p, t in self.placements],
            "enrollment": [
                (p, self.misspelt(t), *self.period(90))
                for p, t in self.placements + self.placements[::3]
            ],
            "schedules": [
                (k, 1, p, self.misspelt(t), *self.period(40)) for k, p, t in self.keys
            ],
            "schedule_detail": [
                self.slot(k, t) for k, _, t in self.keys * 4 + self.keys[:1] * 260
            ],
            "calendar_days": self.calendar(),
            "fte_history": self.history(),
        }
        return {
            **{name: self.dirty(rows) for name, rows in staging_tables.items()},
            "schedule_changes": self.dirty(
                [self.change(n) for n in range(150)], never_null=4
            ),
            "fte_bands": EDGE_CASE_BANDS,
            "band_files": _number_lines(BAND_FILES),
            "extract_files": _number_lines(self.exports()),
            "incoming_rows": _make_incoming_rows(staging_tables, "n" * 41),
            "incoming_bands": [*BANDS, (8.0, 9.0, 10.0)],
        }


def _make_incoming_rows(
    staging_tables: dict[str, list[tuple]], tenant: str
) -> list[tuple]:
    records = [
        dict(zip(schemas.STAGING[name].names, row), table_name=name, source_db=tenant)
        for name in schemas.INCOMING_TABLES
        for row in staging_tables[name][:130]
    ]
    return [tuple(map(record.get, schemas.INCOMING_ROWS.names)) for record in records]


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def write_tables(output_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    return write_tables(output_dir, _TableGenerator(seed).tables())
