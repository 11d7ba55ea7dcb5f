"""Small test tables with a high rate of edge cases and data quality issues.

All data is synthetic, including the deliberately corrupted files.
"""

import csv
import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from basketlens.schemas import DATASET_SCHEMAS, LINES_SCHEMA

# The last two keys sort in opposite order in UTF-8 and UTF-16.
HOUSEHOLDS = [
    "1",
    "1",
    "1",
    "2",
    "02",
    "2 ",
    "",
    "9",
    "10",
    "11",
    "12",
    "13",
    "～",
    "😀",
]
HOUSEHOLDS_WITHOUT_COUPONS = ["12", "13"]
PRODUCTS = ["7", "7", "07", "8", "9", "10", "11", "12", "13", "14", "15", "16", "", "é"]
CAMPAIGNS = ["1", "2", "3", "4", "5", "9", "10", "31", "～", "😀"]
DAYS = [
    -95,
    -28,
    -1,
    0,
    1,
    7,
    8,
    10,
    12,
    15,
    20,
    21,
    25,
    28,
    29,
    30,
    41,
    57,
    58,
    91,
    92,
]
DAYS += [365, 499, 500, 502, 504, 505, 520, 560]
EDGE_CASE_TEXTS = [
    "FRUIT",
    "fruit",
    "FRUIT ",
    " ",
    "",
    "NULL",
    "\\N",
    'a "b", c\\',
    "ü" * 23,
    "#1",
]

CAMPAIGN_DESC = [
    ("TypeA", "1", 10, 20),
    ("TypeA", "1", 10, 20),
    ("TypeB", "2", 15, 25),
    (None, "2", 15, 29),
    ("TypeC", "2", 57, 58),
    ("TypeC", "3", 30, 30),
    ("typea", "4", 42, 12),
    ("TypeB", "5", 50, None),
    ("TypeB", "9", 500, 504),
    ("TypeA", "10", 500, 600),
    (None, "6", 60, 61),
    ("TypeB", None, -5, 400),
    ("TypeB", "～", 0, 8),
    ("TypeB", "😀", 0, 7),
]

REFRESH_BATCHES = [
    (5, datetime(2020, 1, 1), 7, 21),
    (2, datetime(2020, 1, 2), 15, 29),
    (3, datetime(2020, 1, 2), 25, 30),
    (4, datetime(2020, 1, 3), 58, 57),
    (6, datetime(2020, 1, 4), 500, 504),
    (7, datetime(2020, 1, 5), 502, 502),
    (8, datetime(2020, 1, 6), -2, 0),
]


def make_csv_text(
    header: Sequence[str], rows: Iterable[Sequence], line_terminator: str = "\n"
) -> str:
    """Serialize a header and rows to CSV text."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


def make_zip_archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of member name to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


class _RandomDataGenerator(random.Random):
    def mostly(self, value):
        return None if self.random() < 0.06 else value

    def row(self, *choices: Sequence) -> tuple:
        return tuple(self.mostly(self.choice(options)) for options in choices)

    def rows(self, count: int, *choices: Sequence) -> list[tuple]:
        records = [self.row(*choices) for _ in range(count)]
        return records + self.sample(records, count // 8)

    def lines(self, basket_count: int) -> list[tuple]:
        records = []
        for basket_id in range(basket_count):
            household, day, store = map(self.choice, (HOUSEHOLDS, DAYS, "AB "))
            coupon_discounts = (
                []
                if household in HOUSEHOLDS_WITHOUT_COUPONS
                else [-0.5, -1.25, 0.5, -0.004]
            )
            records += self.rows(
                self.choice([1, 2, 3, 5, 9]),
                [household] * 30 + ["1"],
                [str(basket_id)],
                [day] * 30 + [15],
                PRODUCTS + ["unknown"],
                [1, 1, 2, 5, 0, -1, 2_000_000_000],
                [0.1, 0.2, 1.15, 2.5, 19.99, -2.5, 0.0, -0.0, 3.333, math.nan],
                [store] * 30 + ["A"],
                [0.0, -0.0, -0.35, math.nan],
                [0, 59, 60, 905, 1730, 2359, 2400, -5],
                [(day - 1) // 7 + 1] * 10 + [103],
                [0.0, 0.0, 0.0, 0.0, -0.0, math.nan, *coupon_discounts],
                [0.0, -0.25],
            )
        self.shuffle(records)
        return records

    def feed(self, basket_count: int) -> list[tuple]:
        """Generate lines sorted by arrival time: early, at midnight, near the cutoff and very late."""
        hour_offsets = [-30, 0, 9, 9, 9, 23.99, 24, 30.99, 31, 48, 1_000]
        records = [
            (
                datetime(2021, 1, 3)
                + timedelta(line[2] or 0, hours=self.choice(hour_offsets)),
                *line,
            )
            for line in self.lines(basket_count)
        ]
        return sorted(records, key=lambda line: line[0])


def _make_stage_files(lines: list[tuple]) -> list[tuple]:
    header = ",".join(LINES_SCHEMA.names)
    valid_record = "1,b,3,p,1,2.50,s,0,930,1,-0.5,0"
    edge_case_records = [
        valid_record,
        valid_record,
        ",,,,,,,,,,,",
        '"1","b","-3","p","007","2","Kiosk ""Süd"", 2","","930","1","-0.0"," 0"',
        '" 1",b,-2147483648,"",1,2,"a,b",0,930,1,0,0',
        *(
            valid_record.replace(",3,", f",{day},")
            for day in ["2147483648", "+3", "3.0", " 3", "-", "٣"]
        ),
        *(
            valid_record.replace("2.50", sales)
            for sales in ["1e3", ".5", "5.", "NaN", "$2", "$2", "2d"]
        ),
        valid_record + ",",
        valid_record + "\rtail",
        "1,b,x",
        " ",
        "",
        header,
    ]
    file_contents = [
        make_csv_text(LINES_SCHEMA.names, lines[:60]),
        make_csv_text(
            [name.upper() for name in LINES_SCHEMA.names], lines[60:90], "\r\n"
        ),
        "\n\r\n" + "\r\n".join([header.replace("day", '"Day"'), *edge_case_records]),
        header.replace("basket_id,day", "day,basket_id")
        + f"\n{valid_record}\n{valid_record}\n",
        header.removesuffix(",coupon_match_disc") + f"\n{valid_record}",
        header,
        "",
    ]
    return [
        (file_id, f"load-{file_id}.csv", text)
        for file_id, text in enumerate(file_contents)
    ]


def _make_source_files(tables: Mapping[str, list[tuple]]) -> list[tuple]:
    files = []
    for dataset, schema in DATASET_SCHEMAS.items():
        rows = [row for row in tables[dataset] if "\n" not in "".join(map(str, row))]
        columns, csv_name, zip_name = (
            schema.names,
            f"{dataset}.csv",
            f"{dataset}.csv.zip",
        )
        csv_parts = [make_csv_text(columns, rows[offset::6]) for offset in range(4)]
        reversed_csv = make_csv_text(
            [name.upper() for name in columns[::-1]],
            (row[::-1] for row in rows[4::6]),
            "\r\n",
        )
        truncated_rows = (row[: 2 + index % 3] for index, row in enumerate(rows[5::6]))
        ragged_csv = "\n" + make_csv_text(columns[:-1], truncated_rows)
        valid_zip = make_zip_archive(
            {"a.csv": csv_parts[0], "b.csv": csv_parts[1] + "END"}, zipfile.ZIP_STORED
        )
        deliveries = [
            (1, csv_name, csv_parts[3].encode()),
            (
                1,
                zip_name,
                make_zip_archive(
                    {
                        "a.csv": csv_parts[0],
                        "notes.txt": "x\ny",
                        "in/b.csv": reversed_csv,
                    }
                ),
            ),
            (2, zip_name, make_zip_archive({csv_name: csv_parts[0]})[:40]),
            (2, f"{csv_name}/{csv_name}", csv_parts[1].encode()),
            (3, zip_name, valid_zip.replace(b"END", b"BAD")),
            (4, csv_name, csv_parts[2].rstrip("\n").encode()),
            (4, f"{csv_name}/{csv_name}", csv_parts[3].encode()),
            (5, csv_name, ragged_csv.encode()),
            (6, zip_name, make_zip_archive({csv_name: make_csv_text(columns, [])})),
            (6, csv_name, csv_parts[3].encode()),
            (7, csv_name, b""),
        ]
        if dataset == "coupon_redempt":
            deliveries = deliveries[4:5]
        for export, name, content in deliveries:
            files.append(
                (len(files), export, dataset, f"export-{export}/{name}", content)
            )
    return files


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    coupon_upcs = ["u1", "u2", "u3", ""]
    campaign_types = ["TypeA", "TypeB", "Type C"]
    demographics = [
        ["young", "old"],
        "ABUa",
        ["low", "mid", "high"],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        ["1", "5+"],
    ]
    tables = {
        "transaction_data": rng.lines(320),
        "campaign_desc": CAMPAIGN_DESC,
        "campaign_table": rng.rows(
            110, campaign_types, HOUSEHOLDS + ["absent"], CAMPAIGNS
        ),
        "coupon": rng.rows(150, coupon_upcs, PRODUCTS + ["absent"], CAMPAIGNS),
        "coupon_redempt": rng.rows(
            250, HOUSEHOLDS[:8] + ["x"], DAYS, coupon_upcs + ["u9"], CAMPAIGNS
        ),
        "hh_demographic": rng.rows(
            16, *demographics, ["0", "1", "3+", "Not stated"], HOUSEHOLDS
        ),
        "product": rng.rows(
            24,
            PRODUCTS + ["unsold"],
            "12",
            EDGE_CASE_TEXTS[:5],
            ["Private", "National", "private"],
            EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS,
            ["9 OZ", "two\nlines", "two\r\nlines", "x" * 3000],
        ),
    }
    refresh_lines = [
        (batch_id, *line)
        for batch_id in (2, 3, 4, 5, 6, 8, 99)
        for line in rng.lines(50)
    ]
    return tables | {
        "source_files": _make_source_files(tables),
        "stage_files": _make_stage_files(tables["transaction_data"]),
        "refresh_batches": REFRESH_BATCHES,
        "refresh_lines": rng.sample(refresh_lines, len(refresh_lines)),
        "transaction_feed": rng.feed(150),
    }
