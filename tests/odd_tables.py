"""Small edge-case test tables. All keys, receipts and malformed lines are synthetic."""

import random
import uuid
from datetime import date, timedelta
from pathlib import Path

from tests.support import at, make_purchase, write_rows
from tillcast.schema import (
    CORRECTIONS_SCHEMA,
    FEED_SCHEMA,
    PURCHASES_SCHEMA,
    REQUESTS_SCHEMA,
)

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
RUNS_SCHEMA = "cutoff date, started_at timestamp_ntz"

TICK = timedelta(microseconds=1)
CARD_IDS = [uuid.UUID(int=random.Random(seed).getrandbits(128)) for seed in range(40)]
SHARED_CARD_ID = CARD_IDS[0]

RUNS = [
    (date(2022, 1, 10), at("2022-01-19 02:11")),
    (date(2021, 12, 27), at("2022-01-05 02:00")),
    (date(1960, 1, 4), at("1960-01-13 02:00")),
    (date(2022, 1, 3), at("2022-01-12 02:00")),
]
BOUNDARY_TIMES = list(
    map(at, ("2021-01-11", "2021-12-20", "2021-12-27", "2022-01-03", "2022-01-10"))
)
EDGE_CASE_TIMES = [
    None,
    at("1969-12-31 23:59:59.5"),
    at("2019-01-01"),
    at("2021-03-28 02:30"),
    at("2021-10-31 02:30"),
    at("2030-06-01"),
    *(
        boundary + offset
        for boundary in BOUNDARY_TIMES
        for offset in (-TICK, timedelta(0), TICK)
    ),
]
EDGE_CASE_AMOUNTS = [None, 0, -2, "0.1", "0.3", "0.0001", 1, 2, 3, "19.99"]
EDGE_CASE_RECEIPTS = [
    None,
    None,
    None,
    "",
    "a",
    "A",
    "a ",
    "é",
    "～",
    "\U0001f381",
    "x" * 2000,
]


def _random_key_variant(rng: random.Random, card_id: uuid.UUID) -> str | None:
    text = str(card_id)
    valid = [text.upper(), card_id.hex, f"{{{text}}}", card_id.urn]
    valid += [f"}}{{{text}", f"uuid:{{urn:{text}-}}"]
    invalid = [
        None,
        "",
        "guest",
        f" {text}",
        f"{text}\n",
        text[:-1],
        f"URN:UUID:{text}",
    ]
    invalid += [text[:-3] + "７", "x" + text[1:], f"-{{{text}}}"]
    return rng.choice(rng.choices([[text], valid, invalid], [75, 18, 7])[0])


def _random_purchase(rng: random.Random, start: str, days: int) -> tuple:
    card_id = (
        SHARED_CARD_ID
        if rng.random() < 1 / 3
        else CARD_IDS[int(len(CARD_IDS) * rng.random() ** 2)]
    )
    time = at(start) + timedelta(hours=rng.randrange(24 * days))
    amounts = [rng.choice(EDGE_CASE_AMOUNTS) for _ in range(4)]
    return make_purchase(
        _random_key_variant(rng, card_id),
        rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.15 else time,
        (
            rng.choice(EDGE_CASE_RECEIPTS)
            if rng.random() < 0.2
            else f"r{rng.randrange(900)}"
        ),
        amounts,
        rng.choice(["Y", "Y", "N", "N", "N", "y", "Y ", "YES", "", None]),
    )


def purchases() -> list[tuple]:
    rng = random.Random(1)
    rows = [_random_purchase(rng, "2021-10-01", 96) for _ in range(500)]
    max_amount = "99999999999999.9999"
    return [
        *rows,
        *rng.sample(rows, 30),
        # Gaps of one microsecond under 192 hours and exactly 192 hours.
        *(
            make_purchase(1, time)
            for time in ("2021-12-20 18:00", at("2021-12-28 18:00") - TICK)
        ),
        *(make_purchase(2, time) for time in ("2021-12-20 18:00", "2021-12-28 18:00")),
        # Actual 99-day gaps, equal to the sentinel value.
        *(
            make_purchase(3, time)
            for time in ("2021-03-04", "2021-06-11", "2021-09-18", "2021-12-26")
        ),
        # Mean quantities that are equal as decimals but differ as doubles.
        make_purchase(4, None, amounts=("0.1", 0, 0, 0)),
        *(
            make_purchase(5, None, amounts=(quantity, 0, 0, 0))
            for quantity in ("0.3", 0, 0)
        ),
        # A week with only null totals, and one whose only row is moved to another week by a correction.
        make_purchase(6, "2020-05-05", amounts=(None, 1, 1, None)),
        make_purchase(7, "2020-06-06", "moved"),
        make_purchase(
            8,
            "2021-12-30",
            amounts=(max_amount, max_amount, f"-{max_amount}", f"-{max_amount}"),
        ),
        # Under 24 hours of wall-clock time, spanning the end of daylight saving time.
        *(make_purchase(9, time) for time in ("2021-10-30 12:00", "2021-10-31 11:30")),
    ]


def feed() -> list[tuple]:
    rng = random.Random(2)
    rows = [_random_purchase(rng, "2021-12-15", 45) for _ in range(250)]
    rows += [
        *rng.sample(rows, 30),
        make_purchase(7, "2020-07-07", "moved"),
        make_purchase(10, "2021-12-01"),
    ]
    arrival_times = [at("2022-01-05") + timedelta(hours=6 * step) for step in range(70)]
    arrival_times += [
        start + offset
        for _, start in RUNS[:2] + RUNS[3:]
        for offset in (-TICK, TICK * 0)
    ]
    ids = rng.sample(range(-5, 10_000), len(rows))
    return [
        (delivery_id, rng.choice(arrival_times), *row)
        for delivery_id, row in zip(ids, rows, strict=True)
    ]


def corrections() -> list[tuple]:
    """Generate corrections, many of which arrive at or before a delivery of the same receipt."""
    rng = random.Random(5)
    deliveries = [row for row in feed() if row[3] is not None]
    receipts = [row[1] for row in purchases() if row[1] is not None] + ["unknown"]
    rows = [(0, at("2022-02-01"), "moved", None, at("2021-12-01"))]
    for correction_id in rng.sample(range(1, 1000), 150):
        key, _, time, *_ = _random_purchase(rng, "2021-11-01", 90)
        _, received_at, _, feed_receipt, *_ = rng.choice(deliveries)
        rows.append(
            (
                correction_id,
                received_at,
                rng.choice([feed_receipt, rng.choice(receipts)]),
                key,
                time,
            )
        )
    return rows


def requests() -> list[tuple]:
    rng = random.Random(3)
    deliveries = [row for row in feed() if row[4]]
    rows = []
    for request_id in range(120):
        _, received_at, key, _, purchased_at, *_ = rng.choice(deliveries)
        week = timedelta(hours=168)
        requested_at = rng.choice(
            [purchased_at, purchased_at - week, received_at, purchased_at - week / 5]
        )
        requested_at += rng.choice([-TICK, TICK * 0, TICK])
        hour_offsets = [rng.randrange(-900, 50) for _ in range(rng.randrange(7))]
        times = [requested_at + timedelta(hours=offset) for offset in hour_offsets]
        payload = rng.choice(
            [None, [], [None], [requested_at], times, times * 2 + [None], times]
        )
        rows.append(
            (
                request_id,
                rng.choice([key] * 9 + [str(uuid.UUID(int=99))]),
                requested_at,
                payload,
            )
        )
    return rows + rng.sample(rows, 15)


HEADER = (
    "contact_key;transaction;date_key;is_online;"
    "core_quantity;other_quantity;core_revenue;other_revenue"
)


def make_export_line(
    key=SHARED_CARD_ID, receipt="t1", time="2021-12-01", flag="Y", amount="1"
) -> str:
    """Build a CSV line matching the columns in ``HEADER``."""
    return f"{key};{receipt};{time};{flag};2;{amount};3.5;{amount}"


def generate_export_files() -> dict[str, list[str | None]]:
    """Return export lines keyed by file name; None marks a skipped line number."""
    times = ["2021-12-01 10:00:00", "2021-12-01T10:00:00", "2021-03-28 02:30:00"]
    times += ["2020-02-29", "NA"]
    times += [
        "2021-02-29",
        "2021-13-45",
        "2021-12-01 24:00:00",
        "2021-12-01 10:00:60",
        "2021-1-1",
    ]
    times += [
        "2021-12-01 10:00",
        " 2021-12-01",
        "2021-12-01 10:00:00Z",
        "0001-01-01",
        "0000-01-01",
    ]
    amounts = [
        "-0",
        "007",
        "99999999999999.9999",
        '"1.5"',
        "NULL",
        '"NaN"',
        "",
        "1.23456",
        "1,5",
    ]
    amounts += ["100000000000000", "+1", ".5", "5.", "1e3", " 1", "nan", "１", "1\r"]
    receipts = ['"a;b"', '"say ""hi"""', '""', '""""', "N/A", "a\rb"]
    receipts += ['a"b', '"a"b', '"open', ' "a"']
    keys = [
        SHARED_CARD_ID.urn,
        f'"{SHARED_CARD_ID}"',
        "",
        "NA",
        "guest",
        f"{SHARED_CARD_ID} ",
    ]
    quoted_header = ";".join(f'"{name}"' for name in HEADER.split(";"))
    return {
        "values.csv": [
            HEADER,
            *(make_export_line(time=time) for time in times),
            *(make_export_line(amount=amount) for amount in amounts),
            *(make_export_line(receipt=receipt) for receipt in receipts),
            *(make_export_line(key=key) for key in keys),
            *(make_export_line(flag=flag) for flag in ("y", '"Y"', "Y ", "")),
            make_export_line(key="guest", time="never", amount="much"),
            make_export_line(time="never", amount="much"),
        ],
        "shapes.csv": [
            HEADER,
            "",
            " ",
            ";;;;;;;",
            make_export_line() + ";",
            make_export_line()[:-2],
            HEADER,
            HEADER,
        ],
        "repeats.csv": [
            quoted_header,
            make_export_line(),
            None,
            make_export_line(),
            HEADER,
        ],
        "notes 100%+é/2021.csv": [
            f"till;note;{HEADER};contact_key",
            f'7;"{"; and "" more " * 2000}";{make_export_line()};ignored',
            f"8;\U0001f381;{make_export_line(key=CARD_IDS[1])};",
        ],
        f"{'выгрузка ' * 22}.csv": [
            f"{HEADER};;Till;till; till",
            f"{make_export_line()};-07;1.50;NA;x",
            f'{make_export_line(key="guest")};3;2;"";1',
            f"{make_export_line()};too;few",
        ],
        "_no_receipts.csv": [
            HEADER.replace("transaction;", ""),
            make_export_line().replace("t1;", ""),
        ],
        "": [HEADER, make_export_line()],
        "header_only.csv": [HEADER],
        "no_header.csv": [None, HEADER, make_export_line()],
        "empty_header.csv": ["", HEADER, make_export_line()],
        "nothing.csv": [""],
        "broken_header.csv": ['"' + HEADER, make_export_line(), '"' + HEADER],
        "marked_header.csv": ["\N{BYTE ORDER MARK}" + HEADER, make_export_line()],
        "commas.csv": [HEADER.replace(";", ","), make_export_line().replace(";", ",")],
        "Case.csv": [
            HEADER.replace("date_key", "Date_Key").replace("is_", " is_"),
            make_export_line(),
        ],
    }


def export_lines() -> list[tuple]:
    rows = [
        (file_name, line_no, line)
        for file_name, lines in generate_export_files().items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return random.Random(4).sample(rows, len(rows))


def write(data_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``data_dir``. If ``empty`` is set, only the run calendar has rows."""
    write_rows(data_dir / "weekly_runs.parquet", RUNS, RUNS_SCHEMA)
    for table_name, generate_rows, schema in (
        ("purchases", purchases, PURCHASES_SCHEMA),
        ("purchase_feed", feed, FEED_SCHEMA),
        ("purchase_corrections", corrections, CORRECTIONS_SCHEMA),
        ("score_requests", requests, REQUESTS_SCHEMA),
        ("export_lines", export_lines, EXPORT_LINES_SCHEMA),
    ):
        write_rows(
            data_dir / f"{table_name}.parquet", [] if empty else generate_rows(), schema
        )
    return str(data_dir)
