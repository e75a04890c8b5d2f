"""Test measures, filters and reports against hand-calculated results for a week of synthetic sales."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, feeds, make_loyalty_record, make_sale, store
from tillhouse.models.lineage import PlannedStar
from tillhouse.plans.star import open_star, publish_star
from tillhouse.reports import sales
from tillhouse.reports.measures import ORDER_MEASURES, measure
from tillhouse.reports.slicing import Selection, slice_star
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse

ANN, BO = "ann@mail.example", "bo@mail.example"
SOUTH = store("S2", "Dale", "QB2")
MOVED = store("N1", "Ashby East", "QB2")
# Unit prices: TEA 2.00, BUN 3.50, POT 20.00.
WEEK_SALES = [
    make_sale("1", "2x TEA|1x BUN", "3/2/2026 8:00", ANN),
    make_sale("2", "1x POT|-1x BUN", "3/3/2026 9:00", ANN, MOVED),
    make_sale("3", "1x TEA|1x BUN|1x MYSTERY", "3/3/2026 10:00"),
    make_sale("4", "-1x TEA", "3/4/2026 11:00", BO, SOUTH),
    make_sale("5", "1x BUN|-1x BUN", "3/7/2026 12:00", "no thanks"),
]


@pytest.fixture(scope="module", params=["planned", "stored"])
def star(request, spark, tmp_path_factory):
    raw_feeds = feeds(spark, WEEK_SALES, [make_loyalty_record(ANN)])
    if request.param == "planned":
        return PlannedStar(raw_feeds)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("week")))
    publish_star(raw_feeds, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def stored_sample(spark, data_root, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("sample"))
    publish_star(
        FeedFolder(spark, str(data_root / "sf0.001")), Warehouse(spark, warehouse_dir)
    )
    return open_star(spark, warehouse_dir)


def test_average_order_value_excludes_return_orders_and_rounds_half_up(star):
    assert sales.kpi_overview(star).collect() == [
        (Decimal("27.50"), 4, Decimal("7.38"), 7, 2)
    ]


def test_average_order_value_is_null_for_store_with_only_returns(star):
    expected = [("N1", Decimal("29.50"), 4, Decimal("7.38")), ("S2", -2, 0, None)]
    assert to_multiset(sales.store_scorecard(star)) == to_multiset(expected)


def test_fractional_orders_include_return_lines_only_for_mixed_orders(star):
    shares = dict(measure(star, ["fractional_orders"], by=["item_category"]).collect())
    expected = {
        "Brews": "0.8333",
        "Bakes": "2.3333",
        "Gear": "0.5",
        "Unknown": "0.3333",
    }
    assert shares == {category: Decimal(share) for category, share in expected.items()}


def test_region_filter_does_not_double_count_multi_region_store(star):
    selection = Selection(values={"region": ["QA1", "QB2"], "tier": []})
    assert measure(star, ["net_revenue"], selection=selection).collect() == [
        (Decimal("27.50"),)
    ]


def test_multi_region_store_revenue_is_attributed_per_transaction(star):
    by_region_df = measure(star, ["net_revenue", "line_revenue"], by=["region"])
    assert to_multiset(by_region_df) == to_multiset(
        [("QA1", 13, 13), ("QB2", Decimal("14.50"), Decimal("14.50"))]
    )
    tables_without_pos = {name: star[name] for name in ("fct_orders", "dim_store")}
    with pytest.raises(ValueError, match="store N1 has more than one region"):
        measure(tables_without_pos, ["net_revenue"], by=["region"])


def test_item_filters_apply_to_lines_but_not_orders(star):
    filters = {
        "customer_type": ["member"],
        "item_category": ["Bakes"],
        "store_id": ["N1"],
    }
    filtered_tables = slice_star(
        star, Selection(date(2026, 3, 3), date(2026, 3, 3), filters)
    )
    assert filtered_tables["fct_orders"].select("tx_id", "line_count").collect() == [
        ("2", 2)
    ]
    totals_df = measure(filtered_tables, ["line_revenue", "fractional_orders"])
    assert totals_df.collect() == [(Decimal("-3.50"), Decimal("0.5"))]


def test_filter_with_no_matches_returns_totals_row(star):
    selection = Selection(values={"day_name": ["Sunday"]})
    assert measure(star, ORDER_MEASURES, selection=selection).collect() == [
        (0, 0, None)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"names": ["orders"], "by": ["item_category"]}, "single item"),
        (
            {"names": ["orders"], "selection": Selection(values={"item_code": ["A"]})},
            "single item",
        ),
        ({"names": ["profit"]}, "unknown measures"),
        ({"names": ["orders"], "by": ["colour"]}, "no dimension"),
    ],
)
def test_measure_rejects_invalid_arguments(arguments, message):
    with pytest.raises(ValueError, match=message):
        measure({}, **arguments)


def test_selection_rejects_string_instead_of_list():
    with pytest.raises(TypeError, match="must be a list"):
        Selection(values={"tier": "Gold"})
