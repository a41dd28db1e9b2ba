"""Small golden dataset for one business day, with hand-computed expected reports.

All names and tax ids are synthetic.
"""

from datetime import date

from tests.support import make_feed_file_rows, make_feed_line, parse_rows
from tieout.operators.reports import REPORT_SCHEMAS
from tieout.sources.feeds import FUND_FEED, HOLDER_FEED, OMNIBUS_FEED, REGISTRY_FEED
from tieout.sources.schemas import TABLE_SCHEMAS

AS_OF_DATE = date(2023, 3, 24)

# id, name, tax id, processing group, status
CLIENTS = [
    (1, "Ana Lima", "11111111111", 1, 1),
    (2, "João Reis", "22222222222", 1, 1),
    (3, "Caio Melo", "33333333333", 1, 1),
    (4, "Dora Paz", "44444444444", 1, 0),
    (10, "Fundo Alfa", "10000000000110", 7, 1),
    (11, "Fundo Beta", "11000000000111", 8, 1),
    (99, "Fundo Fora", "99000000000199", 7, 1),
]
SECURITIES = """
    101;AAA;1;CDB - Banco X - 2026;2022-01-10;2026-01-12;1000
    102;BBB;2;DEB Energia - 2027;2021-05-03;2027-05-03;500
    103;CCC;1;CDB Solo;2022-06-01;2025-06-02;250.5
    104;CCC;1;CDB Solo antigo;2022-06-01;2025-06-02;1
    105;DDD;3;CDCA Agro - 1;2022-02-01;2025-02-03;100
    106;210100;4;LFT 2029;2020-01-02;2029-03-01;1000
    107;GGG;2;DEB Zero - 1;2020-01-02;2028-01-03;10
    108;HHH;2;DEB Beta - 1;2020-01-02;2028-01-03;20
"""
# client, security, quantity
LOTS = [
    (1, 101, "0.1"),
    (1, 101, "0.2"),
    (1, 105, "7"),
    (1, 106, "9"),
    (1, 107, "5"),
    (2, 103, "4"),
    (10, 102, "100"),
    (11, 108, "3"),
    (99, 101, "50"),
]
FEED_RECORDS = {
    "omnibus": """
        60001101;CDB;AAA;20220110;20260112;0,3
        60001101;CDCA;DDD;20220201;20250203;7,0
        60001101;LCI;EEE;20230102;20240102;8,0
        60001101;DEB;GGG;20200102;20280103;0,0
        60001003;CDB;AAA;20220110;20260112;2,0
        60001003;CFF;FFF;20200102;20300102;1,0
    """,
    "holder": """
        111.111.111-11;ANA LIMA;CDB;AAA  ;0,3
        111.111.111-11;ANA LIMA;CDCA;DDD;7,0
        111.111.111-11;ANA LIMA;DEB;GGG;0,0
        111.111.111-11;ANA LIMA;CFF  ;FFF;1,0
        333.333.333-33;CAIO MELO;LCI;EEE;6,0
        444.444.444-44;DORA PAZ;LCI;EEE;2,0
    """,
    "registry": """
        A1;FUNDO ALFA FIM;10.000.000/0001-10;ALFA
        A2;FUNDO ALFA DUP;10.000.000/0001-10;ALFA
    """,
    "fund": """
        ALFA;A1;DEB;BBB;20210503;20270504;90,5
        ALFA;A1;CFF;FFF;20200102;20300102;3,0
        ÓRFÃO;A9;DEB;BBB;20210503;20270504;1,0
    """,
}

EXPECTED_REPORTS = {
    # Fundo Beta has no custody records, so it appears in neither break report.
    "fund_breaks": """
        BBB;FUNDO ALFA FIM;10;DEB Energia;2021-05-03;2027-05-04;2027-05-03;90.5;100;-9.5
    """,
    # AAA reconciles because 0.1 + 0.2 is exactly 0.3. The row with no name is an inactive holder.
    "managed_breaks": """
        CCC;2;João Reis;CDB;CDB Solo;;;2025-06-02;4;;-4
        DDD;1;ANA LIMA;CDCA;;2022-02-01;2025-02-03;;;7;7
        EEE;3;CAIO MELO;;;2023-01-02;2024-01-02;;;6;6
        EEE;;;;;2023-01-02;2024-01-02;;;2;2
        GGG;1;ANA LIMA;DEB;DEB Zero;2020-01-02;2028-01-03;2028-01-03;5;0;-5
    """,
    "own_account_report": """
        60001003;CDB;AAA;2022-01-10;2026-01-12;2
    """,
    # Security 104 shares code CCC but has no positions. GGG's zero custody counts as missing.
    "missing_at_custodian": """
        CCC;CDB Solo;true;false;4;103;2022-06-01;2025-06-02;250.5;1002
        GGG;DEB Zero;true;false;5;107;2020-01-02;2028-01-03;10;50
        HHH;DEB Beta;false;false;3;108;2020-01-02;2028-01-03;20;60
    """,
    # DDD is an unmatured CDCA, which is filtered out on the book side only.
    "missing_in_book": """
        DDD;CDCA;2022-02-01;2025-02-03
        EEE;LCI;2023-01-02;2024-01-02
    """,
}


def tables(days=(AS_OF_DATE,)):
    """Build the input tables, repeating the same positions for each day."""
    securities = parse_rows(TABLE_SCHEMAS["securities"], SECURITIES)
    maturities = {row[0]: row[5] for row in securities}
    return {
        "security_types": [(1, "CDB"), (2, "DEB"), (3, "CDCA"), (4, "LFT")],
        "securities": securities,
        "persons": [client[:3] for client in CLIENTS],
        "book_clients": [(*client[:2], *client[3:]) for client in CLIENTS],
        "excluded_clients": [(99, None)],
        "position_history": [
            (day, client, security, quantity, maturities[security], f"{day} 20:00")
            for day in days
            for client, security, quantity in LOTS
        ],
        **{
            feed.table: [
                row
                for day in days
                for row in make_feed_file_rows(feed, day, _build_feed_lines(feed))
            ]
            for feed in (OMNIBUS_FEED, HOLDER_FEED, REGISTRY_FEED, FUND_FEED)
        },
    }


def expected_report_rows(name, days=(AS_OF_DATE,)):
    """Return the expected rows of the named report for the given days."""
    lines = [
        f"{day};{line.strip()}"
        for day in days
        for line in EXPECTED_REPORTS[name].strip().splitlines()
    ]
    return parse_rows(REPORT_SCHEMAS[name], "\n".join(lines))


def _build_feed_lines(feed):
    records = FEED_RECORDS[feed.name].strip().splitlines()
    return [make_feed_line(feed, *record.strip().split(";")) for record in records]
