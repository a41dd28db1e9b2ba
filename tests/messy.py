"""Generate random input tables with many nulls, duplicates, key collisions and malformed lines.

All data is synthetic, including the names, tax ids and corrupted text. Values are sampled from
small pools so that they collide often.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.support import make_feed_file_rows, make_feed_line
from tieout.sources.feeds import FUND_FEED, HOLDER_FEED, OMNIBUS_FEED, REGISTRY_FEED

# Includes a Saturday and skips one weekday, which therefore has no data.
DAYS = [date(2023, 3, day) for day in (14, 16, 17, 18, 20, 21, 22, 23, 24)]
CODES = [
    "AB1",
    "AB2",
    "ab1",
    "#AB1",
    "AB-12",
    "CD9",
    "CD",
    "EF7",
    "GH5",
    "Ñ8",
    "😀",
    "～",
    "#",
]
BOOK_CODES = [
    *CODES,
    " AB1\t",
    "CD9#",
    "XY1",
    "XY3",
    "760199 ",
    "100000",
    "",
    " ",
    None,
]
CUSTODY_CODES = [*CODES, "AB1  ", "XY2", "xy1", "XY", "210100", ""]
TYPES = [
    "CDB",
    "DEB",
    "CDCA ",
    "CFF",
    "ntn-b",
    "Compromissada LFT",
    "cff",
    " ",
    None,
    "CDB",
]
TAX_IDS = [
    "01111111111",
    "22222222222",
    "33333333333",
    "10000000000110",
    "11000000000111",
]
DIRTY_TAX_IDS = [
    *TAX_IDS * 2,
    "011.111.111-11",
    " 10.000.000/0001-10\t",
    "1111111111",
    "AB1",
    "..-",
]
NAMES = [
    "Ana Lima",
    "ANA  LIMA.",
    "João Açaí Peçanha",
    "JOAO ACAI PECANHA",
    'Zé "Z" Straße',
    "",
    "Li",
]
DESCRIPTIONS = [
    "CDB - X - 26",
    "-lead",
    " - ",
    "a\nb - c\n",
    "semi;colon",
    "😀-😀",
    "plain ",
    "",
    None,
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "3",
    "10",
    "0.1",
    "0.2",
    "0.00000001",
    "0",
    "-1",
    "12345.6789",
    None,
]
RAW_QUANTITIES = [
    "1",
    "2",
    "3",
    "10",
    "100",
    "0,3",
    "1.001",
    " 2\t",
    "0",
    "-1",
    "-2,0",
    "",
]
MALFORMED_QUANTITIES = [
    "1.234,5",
    "1e3",
    "+1",
    "1,",
    ",5",
    "١",
    "1 2",
    "0,123456789",
    "1" * 16,
    "NaN",
]
RAW_DATES = [
    "20260112",
    " 20250602 ",
    "20230230",
    "00000101",
    "2026011",
    "2026-1-1",
    "15821010",
    "",
]
TIMESTAMPS = [
    "2026-01-12",
    "2026-01-12 15:30",
    "2025-06-02",
    "2030-01-01",
    "2023-04-10",
    None,
]
SHORT_NAMES = ["ALFA", "ALFA ", "alfa", "BETA", "007", "GAMA", ""]
REQUEST_BODIES = ['{"fundo": "ação"}', "x" * 200, "😀\r\n", " ", "", None]


def tables(seed):
    rng = random.Random(seed)
    choice = rng.choice
    return {
        "security_types": list(enumerate(TYPES)),
        "securities": [
            (
                security_id,
                choice(BOOK_CODES),
                choice([0, 0, 1, 1, *range(len(TYPES)), 77, None]),
                choice(DESCRIPTIONS),
                choice(TIMESTAMPS),
                choice([*TIMESTAMPS, "2023-03-27 23:00", "2023-03-28", "2020-01-01"]),
                choice(["1", "1000", "0.0000005", "0.33333333", "0", "-2", None]),
            )
            for security_id in range(-2, 38)
        ],
        "persons": [
            (person_id, choice([*NAMES, None]), choice([*DIRTY_TAX_IDS, None]))
            for person_id in range(-1, 15)
        ],
        "book_clients": [
            (
                client_id,
                choice([*NAMES, None]),
                choice([1, 1, 7, 23, None]),
                choice([1, 1, 1, 0, None]),
            )
            for client_id in range(1, 17)
        ],
        "excluded_clients": [(3, None), (3, "twice"), (500, "unknown")],
        "position_history": [
            lot
            for _ in range(500)
            for lot in [_random_lot(rng)] * choice([1, 1, 1, 2, 3])
        ],
        **{
            feed.table: _random_feed_files(rng, feed)
            for feed in (OMNIBUS_FEED, FUND_FEED, HOLDER_FEED, REGISTRY_FEED)
        },
        "fund_requests": [
            (
                request_id,
                datetime(2023, 3, 12, 1, 50)
                + timedelta(
                    seconds=100 * rng.randrange(70), microseconds=choice([0, 0, 1])
                ),
                choice(REQUEST_BODIES),
            )
            for request_id in rng.sample(range(1000), 120)
        ],
    }


def _random_lot(rng):
    day = rng.choice(DAYS)
    end_of_day = datetime.combine(day, time(23, 59, 59))
    return (
        day,
        rng.randrange(-1, 17),
        rng.choice([0, 1, rng.randrange(-2, 40), rng.randrange(-2, 40)]),
        rng.choice(QUANTITIES),
        rng.choice([*TIMESTAMPS, "2023-03-20"]),
        end_of_day + timedelta(seconds=rng.choice([0, 0, 0, 1, 10**6])),
    )


def _random_feed_files(rng, feed):
    rows = []
    for day in DAYS:
        for participant in ("60001", "00002"):
            if day == DAYS[-1] or rng.random() < 0.8:
                received_at = datetime.combine(day, time(3)) + timedelta(
                    days=rng.choice([1, 1, 2, 4])
                )
                lines = [
                    _random_feed_line(rng, feed, participant)
                    for _ in range(rng.choice([0, 25, 25, 40]))
                ]
                file_rows = make_feed_file_rows(
                    feed, day, lines, participant, received_at
                )
                file_name = f"{participant}_{day:%y%m%d}_{feed.ending}"
                rows += [
                    (file_name, 1, " \t", received_at),
                    (file_name, 1000, "", received_at + timedelta(hours=1)),
                ]
                # Headers and trailers may look like records, and line numbers may have gaps.
                rows += [
                    (
                        file_name,
                        2 * line_no,
                        rng.choice([text, _random_feed_line(rng, feed, participant)]),
                        received_at,
                    )
                    for _, line_no, text, _ in file_rows
                ]
    for invalid_name in (
        "60001_230324_{}.tmp",
        "60001_230230_{}",
        "6001_230324_{}",
        "60001_230324_{}\n",
    ):
        lines = [_random_feed_line(rng, feed, "60001")]
        rows += make_feed_file_rows(
            feed, DAYS[-1], lines, name=invalid_name.format(feed.ending)
        )
    rng.shuffle(rows)
    return rows


def _random_feed_line(rng, feed, participant):
    value_pools = {
        "fund_short_name": SHORT_NAMES,
        "account": [f"{participant}003", f" {participant}003", "60001101", "ALFA", ""],
        "instrument_type": ["CDB", "CDB", "DEB ", "CFF ", "cff", ""],
        "instrument_code": [*CUSTODY_CODES, *["AB1", "CD9"] * 8],
        "issue_date": RAW_DATES,
        "maturity_date": RAW_DATES,
        "quantity": RAW_QUANTITIES * 8 + MALFORMED_QUANTITIES,
        "tax_id": [*DIRTY_TAX_IDS, "99999999999", "88888888888", ""],
        "holder_name": NAMES,
        "fund_name": ["FUNDO", "FUNDO", ""],
    }
    line = make_feed_line(
        feed, *(rng.choice(value_pools[field]) for field in feed.fields)
    )
    return rng.choice(
        [*[line] * 20, f"{line};", f"{line}\r\n", line[: len(line) // 2], "", '"']
    )
