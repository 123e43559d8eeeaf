"""Small tables of edge-case values. All data is synthetic, and the malformed files are intentional."""

import datetime
import json
import random

from tests.support import at

MAX, MIN, MAX_INT = 2**63 - 1, -(2**63), 2**31 - 1
NAN, INFINITY = float("nan"), float("inf")

_random = random.Random(7)

TITLES = [
    "Red Ring",
    "RED  RING",
    "\tRed Ring\n",
    "Red Ring!",
    "Red Ring !",
    "The Red Ring",
    "Red Ring (2001)",
    "Red Rung",
    "Amélie",
    "Ame\N{COMBINING ACUTE ACCENT}lie",
    "七人の侍",
    "𠮷野家",
    "ｚ",
    "8½",
    "Night-Owl",
    "Two\nLines",
    'Say "No", \\',
    "",
    "!!!",
    "! !",
    None,
    "Long " * 300,
]
YEARS = [
    "2001",
    "(2001)",
    "2002",
    "FY2003",
    "2005",
    "2015-07-16",
    "1888",
    "1887",
    "16/07/2010",
    "TBA",
    None,
    str(MAX_INT),
]
AMOUNTS = [
    None,
    None,
    0,
    -5,
    1,
    100,
    101,
    999_999,
    1_000_000,
    20_000_000,
    100_000_000,
    MAX,
    MAX - 1,
    MIN,
]
SCORES = [None, NAN, INFINITY, -0.0, 0.0, 4.45, 7.25, 8.0, 10.0, 10.5, -1.0]
INTEGER_STRINGS = [
    None,
    "",
    "0",
    "55",
    " 87 ",
    "87.9",
    "-87.9",
    ".5",
    "100",
    "101",
    "1e2",
    "87%",
    "1,200",
    str(MAX_INT),
    "-2147483648",
]
FLOAT_STRINGS = [
    None,
    "",
    "7.5",
    " 8 ",
    "8,2",
    "1e1",
    "-0.0",
    "0",
    "NaN",
    "Infinity",
    "11",
    "tbd",
]


def _rows(count: int, *value_pools: list) -> list[tuple]:
    rows = [tuple(_random.choice(pool) for pool in value_pools) for _ in range(count)]
    return rows + _random.sample(rows, count // 10)


def _updates(count: int, *value_pools: list) -> list[tuple]:
    timestamps = [
        None,
        at(2),
        at(2, 23, 59),
        at(3),
        at(3, microsecond=1),
        at(4, 12),
        at(8, 23),
        at(9),
        at(10, 5),
        at(17),
        at(30),
    ]
    films = [("Red Ring", "2001")] * 4 + [
        ("red ring!", "(2001)"),
        ("Amélie", "2002"),
        ("", "2005"),
        ("Newcomer", "1999"),
    ]
    films += [
        ("Night-Owl", "2001"),
        (None, "2001"),
        ("Red Ring", "1887"),
        ("Red Ring", None),
    ]
    rows = []
    for update_id in _random.sample(range(-5, 10 * count), count):
        sent_at = _random.choice(timestamps)
        delay = datetime.timedelta(
            seconds=_random.choice([-90, 0, 0.25, 3600, 3600.000001, 700_000])
        )
        values = [_random.choice(pool) for pool in value_pools]
        rows.append(
            (
                update_id,
                sent_at,
                (sent_at or at(5)) + delay,
                *_random.choice(films),
                *values,
            )
        )
    return rows + _random.sample(rows, count // 5)


def _box_updates() -> list[tuple]:
    markets = ["domestic"] * 4 + ["international"] * 3 + ["Domestic", None]
    kinds = ["set"] * 6 + ["withdraw", "withdraw", "SET", None]
    rows = _updates(160, markets, kinds, [*AMOUNTS, 89, 90])
    return [
        (*row[:3], market, kind, title, year, gross)
        for *row, title, year, market, kind, gross in rows
    ]


def _csv_lines() -> list[tuple]:
    titles = [
        "Red Ring",
        "Amélie",
        '"Ring, The"',
        '"The \\"Red\\" Ring"',
        '"\\", or"',
        "Ring, The",
        "",
        '""',
        "#1",
        '6" Nails',
    ]
    years = ["2001", "2001", "2002", "1887", "TBA", ""]
    numbers = [
        "5",
        "+7",
        "-3",
        "",
        '"12"',
        " 12",
        "12.50",
        "$12",
        '"1,000"',
        str(MAX),
        str(MAX + 1),
        "１２",
        "NaN",
    ]
    column_counts = {
        "critics": 5,
        "box_domestic": 3,
        "box_international": 3,
        "financials": 4,
        "posters": 2,
    }
    headers = [
        "title,year,box_office_gross_usd",
        "Title,Year,Gross",
        "title,year,budget,marketing",
        "",
    ]
    rows = []
    for feed, num_columns in column_counts.items():
        stable_records = [
            f"Steady,1990{',1' * (num_columns - 2)}",
            f"Steady,1991{',2' * (num_columns - 2)}",
        ]
        for day in (2, 3, 4, 5, 6, 9):
            if (feed, day) == ("financials", 4):
                continue
            records = [
                ",".join(
                    [
                        _random.choice(titles),
                        _random.choice(years),
                        *_random.choices(numbers, k=num_columns + column_delta - 2),
                    ]
                )
                for column_delta in _random.choices([0, 0, 0, 0, -1, 1], k=6)
            ]
            intermittent_records = [] if day == 5 else [f"Visitor,{1950 + (day == 9)}"]
            lines = [
                _random.choice(headers),
                *stable_records,
                *records,
                *intermittent_records,
                "",
                " \t",
                ",",
                "Lonely",
            ]
            file_id = len(rows)
            rows += [
                (file_id, line_no, datetime.date(2026, 3, day), feed, line)
                for line_no, line in enumerate(lines, 1)
            ]
    return rows


def _audience_files() -> list[tuple]:
    records = [
        {
            "title": "Red Ring",
            "year": 2001,
            "audience_avg": 7,
            "audience_count": 10,
            "domestic_gross": 5,
        },
        {
            "title": 1917,
            "year": "c. 2019",
            "audience_avg": "NaN",
            "audience_count": "10",
            "domestic_gross": 1.5,
        },
        {
            "Title": "Cased",
            "year": 2001,
            "audience_count": MAX + 1,
            "panel": {"title": "Inner", "year": [1]},
        },
        {
            "title": True,
            "year": {"value": 2001},
            "audience_avg": [1],
            "domestic_gross": MIN,
        },
        {"title": 'Say "title": [', "year": 1887},
        {"title": "Infinity", "year": 2001, "audience_avg": "-INF"},
        {},
    ]
    json_array = json.dumps(records, indent=2)
    json_object = json.dumps(records[0])
    valid = [json_array, json_object, " [ ]\n"]
    malformed = [
        "",
        " \n",
        json_array[:-1],
        json_array[:90],
        f"{json_object}\n{json_object}",
        f"{json_array} x",
        "[]]",
        "[],0]",
        f"[{json_object}, 3]",
        f"[{json_object}, null]",
        "7",
        "null",
        "[{'title': 'Single Quotes', 'year': 2001}]",
        '[{"title": "Bare", "year": 2001, "audience_avg": NaN}]',
    ]
    bodies_by_day = {
        2: valid,
        3: valid[:1],
        4: valid,
        5: valid[1:],
        6: valid + malformed,
        8: valid,
        9: malformed,
    }
    files = [
        (datetime.date(2026, 3, day), body)
        for day, bodies in bodies_by_day.items()
        for body in bodies
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _title_changes() -> list[tuple]:
    dates = [
        None,
        datetime.date(1960, 1, 1),
        datetime.date(2020, 1, 1),
        datetime.date(2021, 1, 1),
    ]
    chain = [
        (f"Step {step}", "2001", f"Step {step + 1}", "2001", None) for step in range(20)
    ]
    cycle = [
        (f"Loop {step}", "2001", f"Loop {(step + 1) % 4}", "2001", None)
        for step in range(4)
    ]
    edge_cases = [
        ("Night-Owl", "2001", "Step 0", "2001", datetime.date(2030, 1, 1)),
        ("Way In", "2001", "Loop 2", "2001", None),
        ("Same", "2001", "same!", "(2001)", None),
    ]
    return (
        chain
        + cycle
        + edge_cases
        + _rows(60, TITLES[:11], YEARS, TITLES[7:], YEARS, dates)
    )


TABLES = {
    "critics": _rows(
        110, TITLES, YEARS, INTEGER_STRINGS, FLOAT_STRINGS, INTEGER_STRINGS
    ),
    "audience": _rows(140, TITLES, YEARS, SCORES, AMOUNTS, AMOUNTS),
    "box_domestic": _rows(110, TITLES, YEARS, AMOUNTS),
    "box_international": _rows(90, TITLES, YEARS, AMOUNTS),
    "financials": _rows(110, TITLES, YEARS, AMOUNTS, AMOUNTS),
    "csv_lines": _csv_lines(),
    "audience_files": _audience_files(),
    "audience_updates": _updates(120, SCORES, AMOUNTS, AMOUNTS),
    "box_updates": _box_updates(),
    "title_changes": _title_changes(),
    "match_labels": [
        (pair_id, *row)
        for pair_id, row in enumerate(
            _rows(60, TITLES, YEARS, TITLES, YEARS, [True, False, None])
        )
    ],
}
