"""Seeded random feed generators that cover edge cases.

All data is synthetic, and many values are intentionally malformed. One transaction, one customer
and one loyalty email address each have enough rows to be treated as hot keys.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import store

DELIVERY_DATES = [date(2026, 2, 23) + timedelta(weeks=week) for week in range(7)]
HOT_KEY_ROWS = 8_000
COURIER_EMAIL = "van@courier.example"

ITEM_CODES = [f"BW-{number}" for number in range(1, 41)]
EMAIL_ADDRESSES = [
    *(f"user{number}@mail.example" for number in range(30)),
    "u.ser1+tea@mail.example",
    "user1@mail.exampl",
    "zoë@mail.example",
]
STORES = [
    store("N1", "ashby", "qa1"),
    store(" N1 ", "ASHBY", "QA1 "),
    store("N1", "Ashby East", "QA1"),
    store("n1", "Él  Faro", "QB2"),
    store("S2", "Ashby", "ZZ9"),
    store("", " ", ""),
    '{"region": "QB2", "till": {"city": "no"}, "city": "Dale", "store_id": 7}',
]
BAD_STORES = [
    None,
    "",
    "{}",
    "[]",
    "offline",
    store()[:-1],
    store() + "}",
    store(city=None),
]
BAD_TIMES = [
    None,
    "",
    "2026-03-01",
    "02/30/2026 07:00",
    "2026-03-01 25:00:00",
    "3/1/26 7:00",
]
BAD_TOKENS = [
    "",
    " ",
    "VOID",
    "2xBW-1",
    "+2x BW-1",
    "1.5x BW-1",
    "1x BW-1 BIG",
    "2147483648x BW-1",
]
EDGE_CASE_BASKETS = [
    "2147483647x BW-1|1x BW-1",
    "2000000000x NEW-1|2000000000x NEW-2|1x BW-2",
    "40000000x BW-3|1x BW-2",
    "000000000001x BW-1",
    "1x NEW-1|-1x NEW-2",
    "1x BW-1|-1x bw-1",
    "1x unknown_item",
    "|".join(f"1x {code}" for code in ITEM_CODES[:31]),
    "|".join(f"1x {code}" for code in ITEM_CODES[:32]),
]
PRICES = ["$1.25", " 2.50 ", "3.005", "-$0.75", "0", "$ 4", "5.$", ".5"]
BAD_PRICES = [None, "", "$", "1,200.00", "€3", "tbd", "123456789012"]
DESCRIPTIONS = [
    "Brews - Tea",
    "Bakes | Bun - Big",
    "brews - Mate",
    "Gear\t-\tMug",
    "T-Shirt",
    " ",
]
NAMES = ["Ann Lee", "LEE, ANN", "lee,ann,jr", " émile   o'hara ", "", ",", None]
TIERS = ["Gold", " silver ", "NONE", "", None, "staff  RATE"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "catalog_feed": _generate_catalog_rows(rng),
        "catalog_revisions": [
            (*row, rng.choice(DELIVERY_DATES))
            for _ in range(4)
            for row in _generate_catalog_rows(rng)
        ],
        "loyalty_feed": _generate_loyalty_rows(rng),
        "till_feed": _generate_till_rows(rng),
        "catalog_csv": _build_archive_rows(CATALOG_FILES),
        "loyalty_csv": _build_archive_rows(LOYALTY_FILES),
        "till_csv": _build_archive_rows(TILL_FILES),
    }


def _maybe_replace(rng, value, replacements, probability=0.05):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_timestamp(rng):
    # The range includes 8 March 2026, when DST skips an hour in the test session's time zone.
    return datetime(2026, 2, 16) + timedelta(minutes=30 * rng.randrange(48 * 46))


def _generate_catalog_rows(rng):
    codes = [*ITEM_CODES, " bw-39 ", "BW-40", "UNKNOWN_ITEM", "unknown_item", "", None]
    return [
        (
            code,
            _maybe_replace(rng, rng.choice(DESCRIPTIONS), [None]),
            _maybe_replace(rng, rng.choice(PRICES), BAD_PRICES),
        )
        for code in codes
    ]


def _generate_loyalty_rows(rng):
    def make_row(email):
        ts = _random_timestamp(rng)
        updated_at = rng.choice(
            [f"{ts:%Y-%m-%d}", f" {ts:%Y-%m-%dT%H:%M:%S} ", f"{ts}.250"]
        )
        updated_at = _maybe_replace(
            rng, updated_at, [None, "2026", "2026-02-30", "2026-03-01 10:00:00Z"]
        )
        return (
            email,
            rng.choice(NAMES),
            rng.choice(TIERS),
            updated_at,
            rng.choice(DELIVERY_DATES),
        )

    edge_case_emails = [
        None,
        "",
        "NULL",
        "__guest__",
        "no-at-sign",
        " USER3@Mail.Example ",
    ]
    emails = [
        _maybe_replace(rng, rng.choice(EMAIL_ADDRESSES[10:]), edge_case_emails, 0.3)
        for _ in range(90)
    ]
    rows = [make_row(email) for email in [*emails, *[COURIER_EMAIL] * HOT_KEY_ROWS]]
    return rows + rows[:20]


def _generate_till_rows(rng):
    def random_item_token():
        code = _maybe_replace(
            rng, ITEM_CODES[int(rng.random() ** 3 * 40)], ["BW1", "bw-77", "POPUP"]
        )
        token = f"{rng.choice([1, 1, 1, 2, 3, 0, -1])}{rng.choice(['x ', 'X ', ' x  '])}{code}"
        return _maybe_replace(
            rng, rng.choice([token, f" {token.lower()} "]), BAD_TOKENS, 0.01
        )

    def make_row(tx_id, contact):
        ts = _random_timestamp(rng)
        sale_timestamp = rng.choice(
            [f"{ts}", f" {ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute} "]
        )
        basket = "|".join(random_item_token() for _ in range(rng.randint(1, 4)))
        return (
            tx_id,
            _maybe_replace(rng, sale_timestamp, BAD_TIMES),
            contact,
            _maybe_replace(rng, basket, [None], 0.02),
            _maybe_replace(rng, rng.choice(STORES), BAD_STORES),
            rng.choice(DELIVERY_DATES),
        )

    def random_tx_id():
        return _maybe_replace(
            rng, f"T{rng.randrange(500)}", [None, "", " ", " T1", "t1"]
        )

    def random_contact():
        return _maybe_replace(
            rng,
            rng.choice(EMAIL_ADDRESSES),
            [None, " ", "null", "a@b", "__guest__"],
            0.3,
        )

    rows = [make_row(random_tx_id(), random_contact()) for _ in range(600)]
    common_fields = ("2026-03-08 02:30:00", EMAIL_ADDRESSES[0])
    rows += [
        (f"O{i}", *common_fields, basket, STORES[0], DELIVERY_DATES[i % 7])
        for i, basket in enumerate(EDGE_CASE_BASKETS)
    ]
    rows += [
        (
            "Q1",
            "2026-02-20 08:00:00",
            None,
            "-1x BW-1",
            store("QUIET"),
            DELIVERY_DATES[0],
        )
    ]
    rows += [make_row(f"C{i}", COURIER_EMAIL) for i in range(HOT_KEY_ROWS)]
    rows += [
        ("STUCK", *common_fields, "1x BW-1|2x BW-2", STORES[0], DELIVERY_DATES[2])
    ] * HOT_KEY_ROWS
    return rows + rows[:30]


def _build_archive_rows(files):
    return [
        (file_name, 10 * line_number, line)
        for file_name, content in files.items()
        for line_number, line in enumerate(content.split("\n"), start=-1)
    ]


_TILL_HEADER = "tx_id,sale_timestamp,customer_contact,items_sold,store_metadata"
_QUOTED_STORE = '"' + store().replace('"', '""') + '"'

CATALOG_FILES = {
    "plain.csv": 'item_code,description,unit_price\nA,"Brews - 9"" Tea, Hot",$1 \nB,Bun,2\n',
    "_a b+c%20[1]=x:y.csv": '\r\n"item_code","description","unit_price"\r\nC,a"b,3\r',
    "short.csv": "item_code,description,unit_price\nA,B\n  \nA,B,C,\nA,B\n",
    "bad first line.csv": "item_code,description\nitem_code,description\nA,B,1",
    "only header, café 😀.csv": "item_code,description,unit_price",
    "": "\n\r\n",
}
LOYALTY_FILES = {
    "names.csv": (
        "cust_email,full_name,tier,updated_at\n"
        "a@mail.example,Lee, Ann , Jr,Gold,2026-01-01\n"
        'b@mail.example,"Lee, Bo",,2026-01-01\n'
        'null,"Lee","Cy ""C""",none,2026-01-01\n'
        'c@mail.example,"Lee, Di" x,Gold,2026-01-01\n'
        'd@mail.example,,,"",2026-01-01\n'
        'e@mail.example,"open,Gold,2026-01-01\n'
        'f@mail.example,"a"b"\\😀,Gold,2026-01-01'
    ),
    "wide header.csv": "cust_email,full,name,tier,updated_at\ng@mail.example,G,Gold,2026-01-01",
    "repeated header.csv": "cust_email,full_name,tier,updated_at\n" * 3
    + "h,a\rb,,\r\r",
}
TILL_FILES = {
    "week 1.csv": f"{_TILL_HEADER}\nT1,3/8/2026 2:30,,1x A|2x b,{_QUOTED_STORE}\n\n,,,,",
    "week 2.csv": (
        f'\n{_TILL_HEADER}\r\n"T2","2026-3-9 8:0:0","A@mail.example","1x Z",{_QUOTED_STORE}'
    ),
    "week 3.csv": f"{_TILL_HEADER}\nT3,3/9/2026 9:00,,1x A,{store()}",
    "week 4.csv": f"{_TILL_HEADER.upper()}\nT4,3/9/2026 9:00,,1x A,{_QUOTED_STORE}",
}
