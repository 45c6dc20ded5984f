"""Small tables of edge-case rows. All names, addresses and malformed lines are synthetic test data."""

import random
from datetime import timedelta

from tests.support import at

AREAS = (
    ["IT"] * 4
    + ["Marketing"] * 3
    + ["Energy", "it", " IT", "Marketing ", "", "  ", None]
)
COUNTRIES = ["Netherlands"] * 6 + [
    "France",
    "France",
    "Curaçao",
    "CURAÇAO",
    "netherlands ",
    "a/b=%",
    "007",
    "",
    None,
]
PRODUCTS = [
    "Headset",
    "Headset",
    "headset",
    "Café Corner",
    "Cable Kit, Long",
    'Shelf 19"',
    "😀",
    "～",
    "",
    None,
]
COMPANIES = [
    *["Key Account B.V."] * 6,
    *[
        "key account bv",
        '"Key" Acount B.V.',
        "Key Acont BV",
        "MAGIC AG",
        "AGRO SARLS",
        "S.A.S.A.",
        "Øl A/S, Ltd",
    ],
    *[
        "a",
        "b",
        "😀",
        " . ",
        "",
        None,
        "Long " + "name " * 60 + "PLC",
        "Long " + "name " * 60 + "PLG",
    ],
]
NAMES = [
    "Ann Vos",
    "Ann Vos",
    "ann vos",
    "Zoë",
    "zoe",
    "O'Hara, B.",
    'Jo "J" Ek',
    "a\\",
    "x\ny",
    " ",
    "",
    None,
]
ADDRESSES = [
    *[
        "1234 AB, Oss",
        " 1234 AB, Oss ",
        "Laan 5, 9876ZZ, Ede",
        "Laan 1204 II, 1048 vv , Ede, ring twice",
        "4321  CD",
    ],
    *[
        "12345 ABC",
        "1234\tAB",
        "1234\xa0AB",
        "１２３４ AB",
        "1111 AA,2222 BB,3333 CC",
        ",5555 EE,",
    ],
    *['"Huis", Weg 2\\b, 7777 GG\n', "6666\x0bFF", "unknown", "", None],
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12 ",
    "012",
    "+12",
    "-7",
    "0",
    "n/a",
    "12,5",
    "1e3",
    "12\n",
    "\t3",
    "1234567890",
    "５",
]
AMOUNTS = [
    "950.5",
    "81000.25",
    "2.5",
    "3.50",
    "-0.40",
    "-1234.56",
    "999999999.99",
    "80.5 EUR",
    "1.234",
    "5.",
    "9100",
]

HEADERS = {
    "employee_calls": ["id", "area", "calls_made", "calls_successful"],
    "employee_sales": ["id", "name", "address", "sales_amount"],
    "call_sales": [
        "sale_id",
        "caller_id",
        "company",
        "country",
        "product_sold",
        "quantity",
        "age",
    ],
}
EDGE_CASE_LINES = [
    *["", " ", ",,,", '""'],
    *[
        '"open,1',
        '1,st"ray',
        '"a"b,1',
        '"a""b",1',
        '"a\\",1',
        '"a\\\\",b\\',
        '"\\n",1',
        "4",
    ],
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_employee_id():
        return choice([None, 7, 7, -3, 2**62, *range(1, 40)])

    def random_number(low, high):
        return (
            choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else str(rng.randint(low, high))
        )

    def random_amount():
        return choice(
            [
                *AMOUNTS,
                *EDGE_CASE_NUMBERS[:5],
                *(f"{rng.uniform(0, 10**digits):.2f}" for digits in range(2, 8)),
            ]
        )

    def random_timestamp():
        day = choice(
            [
                "2025-01-31",
                "2025-02-28",
                "2025-05-15",
                "2025-06-30",
                "2025-09-30",
                "2025-11-30",
                "2025-12-31",
            ]
        )
        return at(f"{day}T23:00:00") + timedelta(
            minutes=15 * rng.randint(-6, 12), microseconds=choice([0, 0, 0, 1])
        )

    def make_sale(sale_id, received_at):
        caller_id = (
            7
            if rng.random() < 0.35
            else choice(
                [random_employee_id(), random_employee_id(), random_employee_id(), 99]
            )
        )
        company = choice([choice(COMPANIES), f"Buyer {rng.randint(0, 30) * 1111}"])
        details = (
            company,
            choice(COUNTRIES),
            choice(PRODUCTS),
            random_number(1, 5),
            random_number(-1, 60),
        )
        return (
            sale_id,
            caller_id,
            *details,
            None if rng.random() < 0.05 else random_timestamp(),
            received_at,
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 12
        rng.shuffle(rows)
        return rows

    employee_calls = [
        (
            random_employee_id(),
            choice(AREAS),
            random_number(0, 120),
            random_number(20, 110),
        )
        for _ in range(70)
    ]
    employee_calls += [
        (41, "Tiny", "1", "999999999"),
        (42, "Idle", "0", "0"),
        (43, "IT", "100", "29"),
    ]
    employee_sales = [
        (random_employee_id(), choice(NAMES), choice(ADDRESSES), random_amount())
        for _ in range(70)
    ]
    employee_sales += [
        (41, "A", None, "1"),
        (42, "B", None, None),
        (43, "C", None, "-0.40"),
    ]
    employee_sales += [(44, "D", address, "1") for address in ADDRESSES]
    employee_calls += [(44, "Marketing", "4", "3")]
    sale_keys = sorted({(rng.randint(-5, 400), random_timestamp()) for _ in range(600)})
    updates = [
        (
            update_id,
            random_employee_id() or 50,
            *(
                (None,) * 3
                if has_left
                else (choice(AREAS), random_number(0, 99), random_number(0, 99))
            ),
        )
        + (has_left, random_timestamp())
        for update_id, has_left in enumerate(rng.random() < 0.25 for _ in range(60))
    ]
    rows_by_table = {
        "employee_calls": employee_calls,
        "employee_sales": employee_sales,
        "call_sales": [make_sale(*key) for key in sale_keys],
    }
    tables = {
        **{name: with_duplicates(rows) for name, rows in rows_by_table.items()},
        "employee_updates": with_duplicates(updates),
        "csv_lines": _make_csv_lines(rows_by_table, rng),
    }
    tables["call_sales"] += [
        (
            500 + n,
            7,
            "a",
            "France",
            "Headset",
            quantity,
            "40",
            random_timestamp(),
            random_timestamp(),
        )
        for n, quantity in enumerate(["16", "17", "22", "23", "999999999"])
    ]
    return tables


def _make_csv_lines(rows_by_table, rng):
    def format_field(value):
        text = "" if value is None else str(value)
        if isinstance(value, int):
            text = rng.choice(["", "", "", "0", " ", "E-"]) + text
        if "," in text or '"' in text or rng.random() < 0.1:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    lines = []
    for feed, columns in [*HEADERS.items(), ("weather", ["id", "sky"])]:
        layouts = [
            columns,
            columns[::-1],
            ["branch", *columns, columns[1]],
            columns[1:],
            columns[:-1],
        ]
        headers = [",".join(map(format_field, layout)) for layout in layouts]
        headers += [";".join(columns), '"' + ",".join(columns), "", None]
        for header, layout in zip(headers, layouts + [columns] * 4):
            records = [
                dict(zip(columns, row))
                for row in rng.sample(
                    rows_by_table.get(feed, rows_by_table["call_sales"]), 30
                )
            ]
            data_lines = [
                ",".join(format_field(record.pop(name, "x")) for name in layout)
                for record in records
            ]
            file_id = len(lines)
            numbered_lines = enumerate(
                [
                    header,
                    *data_lines,
                    data_lines[0] + ",surplus",
                    header or "",
                    *EDGE_CASE_LINES,
                ],
                start=1,
            )
            lines += [
                (file_id, line_no, feed, text)
                for line_no, text in numbered_lines
                if text is not None
            ]
        lines.append((len(lines), 1, feed, ",".join(columns)))
    return lines
