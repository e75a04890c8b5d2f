"""Tests for Silver, Gold and validation rules, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    SAMPLE_CATALOG,
    WEEK_2,
    WEEK_3,
    to_multiset,
    make_feed_df,
    feeds,
    make_loyalty_record,
    make_sale,
    store,
)
from tillhouse.models import accounts, screening, silver
from tillhouse.models.lineage import PlannedStar, PlannedWarehouse
from tillhouse.schemas import STAR_TABLES
from tillhouse.sources.feeds import FeedFolder


def build_model_rows(spark, name, *columns, **rows):
    model_df = PlannedWarehouse(feeds(spark, **rows))[name]
    return to_multiset(model_df.select(*columns) if columns else model_df)


def test_latest_record_is_chosen_by_timestamp_with_name_as_tiebreaker(spark):
    history = [
        make_loyalty_record("A@mail.example", "Bo", at="2026-02-01"),
        make_loyalty_record("a@mail.example", "al", at="2026-02-01"),
        make_loyalty_record("a@mail.example", "Al", at="2026-02-01"),
        make_loyalty_record("a@mail.example", None, at="2026-02-01"),
        make_loyalty_record("a@mail.example", "Aa", at="2026-01-01", on=WEEK_3),
        make_loyalty_record("a@mail.example", "Aa", at="never"),
        make_loyalty_record("null", "Nobody"),
    ]
    flags = build_model_rows(
        spark, "stg_customers", "full_name", "is_latest", loyalty=history
    )
    assert flags.total() == 7
    assert [name for name, is_latest in flags.elements() if is_latest] == ["Al"]


def test_non_member_customers_are_inferred_from_first_transaction(spark):
    till = [
        make_sale("1", contact="A@mail.example"),
        make_sale("2", contact="b@mail.example", at="2026-03-04 08:00:00"),
        make_sale("3", "-1x TEA", contact="b@mail.example", at="2026-03-03 08:00:00"),
    ]
    loyalty = [make_loyalty_record("a@mail.example"), make_loyalty_record("__guest__")]
    columns = ["customer_id", "customer_type", "updated_at"]
    assert build_model_rows(
        spark, "dim_customer", *columns, till=till, loyalty=loyalty
    ) == to_multiset(
        [
            ("a@mail.example", "member", datetime(2026, 1, 1)),
            ("b@mail.example", "inferred", datetime(2026, 3, 3, 8)),
            ("__guest__", "guest", None),
            ("__unknown__", "unknown", None),
        ]
    )


def test_date_dimension_includes_days_without_sales(spark):
    till = [
        make_sale("1", at="3/1/2026 23:59"),
        make_sale("2", at="3/4/2026 0:00"),
        make_sale("3", at="later"),
    ]
    assert build_model_rows(spark, "dim_date", "date_day", till=till) == to_multiset(
        (date(2026, 3, day),) for day in (1, 2, 3, 4)
    )


@pytest.mark.parametrize(
    ("listed", "revenue"), [([], 0), ([("unknown_item", "Other", "1")], 3)]
)
def test_unknown_item_codes_merge_into_one_line_at_default_price(
    spark, listed, revenue
):
    columns = ["item_code", "quantity", "line_revenue", "order_fraction"]
    rows = {
        "till": [make_sale("1", "1x NEW1|2x NEW2")],
        "catalog": SAMPLE_CATALOG + listed,
    }
    order_lines = build_model_rows(spark, "fct_order_items", *columns, **rows)
    assert order_lines == to_multiset([("UNKNOWN_ITEM", 3, revenue, 1)])


def test_return_order_requires_all_lines_to_be_returns(spark):
    till = [
        make_sale("back", "-1x TEA|-1x BUN"),
        make_sale("mixed", "1x TEA|-1x POT"),
        make_sale("even", "1x TEA|-1x tea"),
        make_sale("no basket", None),
    ]
    orders = build_model_rows(
        spark, "fct_orders", "tx_id", "order_revenue", "is_return_order", till=till
    )
    assert orders == to_multiset(
        [("back", Decimal("-5.50"), True), ("mixed", -18, False), ("even", 0, False)]
    )


def test_duplicate_transactions_inflate_facts_only_without_validation(spark):
    till = [make_sale("1"), make_sale("1 ")]
    columns = ["quantity", "order_fraction"]
    assert build_model_rows(
        spark, "fct_order_items", *columns, till=till
    ) == to_multiset([(2, Decimal("0.5"))] * 2)
    validated_df = PlannedStar(feeds(spark, till))["fct_order_items"]
    assert validated_df.select(columns).collect() == [(1, 1)]


def test_accepts_latest_valid_version_of_each_transaction(spark):
    expected = [
        (make_sale("1", "9x TEA"), "superseded"),
        (make_sale("1", "1x TEA", on=WEEK_2), "superseded"),
        (make_sale("1", "2x TEA", on=WEEK_2), "superseded"),
        (make_sale("1", "2x TEA", on=WEEK_2), "accepted"),
        (make_sale("1", "2x TEA|", on=WEEK_3), "bad_basket"),
        (make_sale(" ", at=None), "missing_id"),
        (make_sale("2", at=None, where=None), "bad_time"),
        (make_sale("3", None, where=store(region=None)), "bad_store"),
        (make_sale("4", "1x UNLISTED", contact="no thanks"), "accepted"),
    ]
    till_df = make_feed_df(spark, "till_feed", [row for row, _ in expected])
    validated_df = screening.screen_till_rows(till_df).select(
        *till_df.columns, "verdict"
    )
    assert to_multiset(validated_df) == to_multiset(
        (*row, verdict) for row, verdict in expected
    )


def test_validated_star_schema_matches_warehouse_built_from_accepted_rows(
    spark, data_root
):
    raw_feeds = FeedFolder(spark, str(data_root / "sf0.001"))
    is_accepted = col("verdict") == "accepted"
    catalog_df = screening.screen_catalog_rows(raw_feeds["catalog_feed"]).filter(
        is_accepted
    )
    reference = PlannedWarehouse(
        {
            "catalog_feed": catalog_df.select("raw.*"),
            "loyalty_feed": raw_feeds["loyalty_feed"],
            "till_feed": screening.screen_till_rows(raw_feeds["till_feed"]).filter(
                is_accepted
            ),
        }
    )
    star = PlannedStar(raw_feeds)
    for name, table_spec in STAR_TABLES.items():
        assert (
            star[name].dtypes
            == reference[name].dtypes
            == list(table_spec.types.items())
        )
        assert to_multiset(star[name]) == to_multiset(reference[name])


def test_links_accounts_by_canonical_email_or_email_typo_with_same_name(spark):
    loyalty = [
        make_loyalty_record("ann.lee+tea@mail.example", "Somebody Else"),
        make_loyalty_record("annlee@mail.example", "Lee, Ann"),
        make_loyalty_record("annle@mail.example", "Ann Lee"),
        make_loyalty_record("annle@mail.example", "Ann Ray"),
        make_loyalty_record("anxle@mail.example", "Ann Ray"),
        make_loyalty_record("anxlee@mail.example", "Bo Kim"),
        make_loyalty_record("nanlee@mail.example", "Ann Lee"),
        make_loyalty_record("x1@mail.example", " "),
        make_loyalty_record("x2@mail.example", " "),
        make_loyalty_record("not an address", "Ann Lee"),
    ]
    linked_df = accounts.link_accounts(
        silver.loyalty_records(make_feed_df(spark, "loyalty_feed", loyalty))
    )
    clusters = {
        email.split("@")[0]: (person_id.split("@")[0], size)
        for email, person_id, size in linked_df.collect()
    }
    assert clusters == {
        **dict.fromkeys(
            ["ann.lee+tea", "annlee", "annle", "anxle"], ("ann.lee+tea", 4)
        ),
        **{singleton: (singleton, 1) for singleton in ["anxlee", "nanlee", "x1", "x2"]},
    }
