"""Unit tests for the cleaning expressions. All values are synthetic, many deliberately malformed."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import struct

from tests.support import evaluate
from tillhouse.functions import baskets, numbers, stores, text, times


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_parse_money_ignores_dollar_signs_and_whitespace_and_rounds_half_up(spark):
    valid = {
        "$ 4.5": "4.5",
        "3.00$\t": "3",
        "2.255": "2.26",
        "-$0.755": "-0.76",
        ".5": "0.5",
    }
    invalid = [None, "", "$", "1,200.00", "€3", "2.10.0", "NaN", "99999999.995"]
    expected = {raw: Decimal(amount) for raw, amount in valid.items()}
    assert_maps(spark, numbers.parse_money, {**expected, **dict.fromkeys(invalid)})


def test_description_splits_on_first_whitespace_padded_separator(spark):
    expected = {
        " Brews  - Tea - Large ": ("Brews", "Tea - Large"),
        "Gear\t|\tMug": ("Gear", "Mug"),
        "T-Shirt": ("Unknown", "T-Shirt"),
        " - Tea": ("Unknown", "- Tea"),
        " ": ("Unknown", ""),
        None: ("Unknown", None),
    }
    assert_maps(spark, lambda raw: struct(*text.split_category(raw)), expected)


def test_normalize_name_reorders_and_capitalizes_space_delimited_words(spark):
    expected = {
        " jo-ann   O'NEIL ": "Jo-ann O'neil",
        "LEE, ANN": "Ann Lee",
        "Lee,Ann,Jr": "Ann Lee",
        "lee ann": "Lee Ann",
        "éMILE ØRN": "Émile Ørn",
        "Lee,": "Lee",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.normalize_name, expected)


def test_blank_labels_fall_back_to_default(spark):
    expected = {
        " GOLD ": "Gold",
        "staff  rate": "Staff Rate",
        " ": "None",
        None: "None",
    }
    assert_maps(spark, lambda raw: text.normalize_label(raw, "None"), expected)


def test_null_string_is_missing_member_email_but_invalid_contact(spark):
    assert_maps(
        spark, text.normalize_member_email, {" NULL ": None, " ": None, "A@B": "a@b"}
    )

    def derive_customer_key(raw):
        contact = text.normalize_email(raw)
        return text.customer_key(contact, text.classify_contact(contact))

    invalid = [
        "null",
        "\t",
        "a@b",
        "a@@b.example",
        "a b@c.example",
        "@b.example",
        "a@b.example\n",
    ]
    expected = {None: "__guest__", " ": "__guest__", " A@B.Example ": "a@b.example"}
    assert_maps(
        spark,
        derive_customer_key,
        {**expected, **dict.fromkeys(invalid, "__unknown__")},
    )


def test_parse_sale_time_accepts_two_formats_and_preserves_times_in_dst_gap(spark):
    dst_gap_times = [
        "03/08/2026 02:30",
        " 3/8/2026 2:30 ",
        "2026-03-08 02:30:00",
        "2026-3-8 2:30:0",
    ]
    invalid = [
        None,
        "2026-03-08",
        "2026-03-08 02:30",
        "2026-03-08T02:30:00",
        "03/08/2026 02:30 PM",
        "08.03.2026 02:30",
        "02/30/2026 07:00",
        "2026-03-08 24:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = {
        **dict.fromkeys(dst_gap_times, datetime(2026, 3, 8, 2, 30)),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, times.parse_sale_time, expected)
    hour = evaluate(
        spark,
        lambda raw: times.hour_start(times.parse_sale_time(raw)),
        dst_gap_times[:1],
    )
    assert hour == [datetime(2026, 3, 8, 2)]


def test_parse_iso_time_requires_full_date_and_no_time_zone(spark):
    expected = {
        " 2026-03-08 ": datetime(2026, 3, 8),
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "2026-03-08 02:30:15.250": datetime(2026, 3, 8, 2, 30, 15, 250_000),
        **dict.fromkeys(
            ["2026", "2026-03", "2026-02-30", "2026-03-08 02:30:00+01:00", "soon"]
        ),
    }
    assert_maps(spark, times.parse_iso_time, expected)


def test_weeks_start_on_monday(spark):
    expected = {
        "2026-03-01": (2026, 3, "March", date(2026, 2, 23), 7, "Sunday", True),
        "2026-03-02": (2026, 3, "March", date(2026, 3, 2), 1, "Monday", False),
    }
    assert_maps(
        spark,
        lambda raw: struct(*times.calendar_attributes(raw.cast("date")).values()),
        expected,
    )


def test_title_case_maps_first_character_to_uppercase_not_unicode_titlecase(spark):
    expected = {
        "ßeta": "SSeta",
        "ǆuro": "Ǆuro",
        " ﬁona  o'ÉIL-ray": "FIona O'éil-ray",
        None: None,
    }
    assert_maps(spark, text.title_case, expected)


def test_store_json_parsing_is_independent_of_formatting(spark):
    base_json = '{"store_id": " n1", "city": "él  faro", "region": "qa1 "}'
    variants = [
        base_json,
        base_json.replace('": ', '":'),
        base_json.replace("é", "\\u00e9"),
        base_json.replace("{", '{"memo": "a", "memo": "b", '),
        base_json.replace("{", '{"till": {"k": 1, "k": 2}, '),
        base_json.replace(
            "{", '{"memo": "%s", "log": [%s0], ' % ("a\\n" * 50_000, "1.5," * 50_000)
        ),
        '{"region":"qa1", "till":{"city":"no"}, "city":"ÉL FARO", "memo":"\\"", "store_id":"n1"}',
    ]
    malformed = [
        None,
        "",
        "offline",
        base_json[:-1],
        base_json + "}",
        base_json + " x",
        f"[{base_json}]",
    ]
    malformed += [
        base_json.replace('"', "'"),
        base_json + ',"x":1',
        base_json + "}] junk",
        base_json + ",1] junk",
    ]
    malformed += [
        base_json + "]",
        f"{base_json},{base_json}",
        '{"store_id": 07}',
        "{1: 2}",
        "\f" + base_json,
    ]
    expected = {
        **dict.fromkeys(variants, ("n1", "Él Faro", "QA1")),
        **dict.fromkeys(malformed, (None, None, None)),
        '{"store_id": 7, "city": null}': ("7", None, None),
        '{"store_id": 7.10, "city": true, "region": 1e2}': ("7.10", "True", "1E2"),
        '{"store_id": 7.1}': ("7.1", None, None),
        base_json.replace("region", "city"): ("n1", "Él Faro", None),
    }
    assert_maps(
        spark,
        lambda raw: struct(*stores.clean_store(stores.parse_store(raw))),
        expected,
    )


def test_parse_store_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(3)

    def generate_fuzzed_json():
        metadata = '{"store_id": "N1", "city": "Él Faro", "region": "QA1"}'
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(metadata) + 1)
            noise = rng.choice(["", '\\"', *"\"\\\t\n ,:{}]'"])
            metadata = metadata[:offset] + noise + metadata[offset + rng.randrange(2) :]
        return metadata

    def parse_strict(metadata):
        try:
            return tuple(map(json.loads(metadata).get, ["store_id", "city", "region"]))
        except json.JSONDecodeError:
            return None

    samples = {generate_fuzzed_json() for _ in range(5000)}
    assert_maps(
        spark,
        stores.parse_store,
        {metadata: parse_strict(metadata) for metadata in samples},
    )


MALFORMED_TOKENS = ["", " ", "2xA", "+2x A", "1.5x A", "1x A B", "\t1x A", "1x A\n"]
TOKENS = {
    " 2 X\ta-1 ": (2, "A-1"),
    "-3x b": (-3, "B"),
    "0x X": (0, "X"),
    "00000000007x A": (7, "A"),
    "-2147483648x A": (-(2**31), "A"),
    "2147483648x A": (None, "A"),
    **dict.fromkeys(MALFORMED_TOKENS, (None, None)),
}


def test_parse_token_requires_full_match(spark):
    assert_maps(spark, lambda raw: struct(*baskets.parse_token(raw)), TOKENS)


def test_basket_is_valid_when_all_tokens_have_a_quantity(spark):
    expected = {
        f"{first}|{second}": TOKENS[first][0] is not None
        and TOKENS[second][0] is not None
        for first in TOKENS
        for second in TOKENS
    }
    large_basket = "|".join(["1x A"] * 100_000)
    expected.update({None: False, large_basket: True, large_basket + "|": False})
    assert_maps(spark, baskets.is_readable_basket, expected)


def test_loose_quantities_ignore_token_boundaries(spark):
    expected = {"1.5x A|-2 X B|3xC": [5, -2], "99999999999x A": [None], "VOID": []}
    assert_maps(spark, baskets.loose_quantities, expected)
