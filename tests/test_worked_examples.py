"""Query tests on small datasets with manually computed results. A dash represents null.

Tea costs 2.00, a bun 3.50 and a pot 20.00. By default, a sale is one tea at store N1 on Monday
2 March 2026.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    SAMPLE_CATALOG,
    WEEK_2,
    make_loyalty_record,
    make_sale,
    store,
    write_feed_folder,
)
from tillhouse.query_index import discover_queries

ANN, BO, CY, DI = (f"{name}@m.example" for name in ("ann", "bo", "cy", "di"))
SOUTH_STORE = store("S2")
LETTER_CATALOG = [(code, f"Gear - {code.lower()}", "1") for code in "BCDEF"]
SALES_TIED_AT_CUTOFF = [
    make_sale("1", "1x F|1x E|1x D|1x C|2x B|3x NEW", "2/28/2026 9:00"),
    make_sale("2", "-2x B", "2/28/2026 9:00"),
]

EXAMPLES = {}


def example(name, expected, till_rows=(), **tables):
    EXAMPLES[name] = {
        "till_feed": till_rows,
        "catalog_feed": SAMPLE_CATALOG,
        **tables,
    }, expected


def on_day(month_day, basket="1x TEA", **details):
    return make_sale(
        f"{month_day}{basket}{details}", basket, f"{month_day}/2026 9:00", **details
    )


example(
    "delivery_gate",
    """
    2026-03-09 dim_item 0 0 False
    2026-03-09 dim_customer 2 3 True
    2026-03-09 dim_store 2 3 True
    2026-03-09 dim_date 2 3 True
    2026-03-09 fct_order_items 2 3 True
    2026-03-09 fct_orders 2 3 True
    2026-03-16 dim_item 1 1 True
    2026-03-16 dim_customer 0 0 False
    2026-03-16 dim_store 0 0 False
    2026-03-16 dim_date 0 0 False
    2026-03-16 fct_order_items 1 1 True
    2026-03-16 fct_orders 1 1 True
    """,
    [
        make_sale("1"),
        make_sale("1"),
        make_sale("2", at="noon"),
        make_sale("3", at="noon"),
        make_sale("1", on=WEEK_2),
    ],
    catalog_revisions=[("TEA", "Brews - Tea", "free", WEEK_2)],
)
example(
    "delivery_lateness",
    """
    N1 100 1 1 8 7
    S2 99 1 0 8 8
    """,
    [
        *(make_sale(f"north {n}") for n in range(99)),
        *(make_sale(f"south {n}", where=SOUTH_STORE) for n in range(98)),
        on_day("3/1"),
        on_day("3/1", where=SOUTH_STORE),
        make_sale("north 0", on=WEEK_2),
    ],
)
example(
    "store_conflicts",
    """
    N1 Ashby QA1 2 2026-03-02 09:00:00 2026-03-03 09:00:00 True
    N1 Dale QA1 2 - - False
    """,
    [
        make_sale("1"),
        on_day("3/3", where=store(city=" ASHBY ")),
        *[make_sale("2", at=None, where=store(city="Dale"))] * 2,
        make_sale("3", where=SOUTH_STORE),
        make_sale("4", where=store("S2", city=None)),
    ],
)
example(
    "check_one_latest",
    "ann@m.example 2 3",
    loyalty_feed=[
        *(make_loyalty_record(address) for address in (ANN, ANN, BO, BO, None)),
        *(make_loyalty_record(address, on=WEEK_2) for address in (ANN, CY, None)),
    ],
)
example(
    "check_order_totals",
    "1 4.00 16.00",
    [make_sale("1"), make_sale("1", where=SOUTH_STORE), make_sale("2")],
)
example(
    "customer_rfm",
    """
    ann@m.example 2 2 4.00 4 4 2
    bo@m.example 4 1 20.00 1 1 4
    cy@m.example 4 1 0.00 1 1 1
    """,
    [
        on_day("3/2", contact=ANN),
        on_day("3/4", contact=ANN),
        on_day("3/2", "1x POT", contact=BO),
        on_day("3/2", contact=CY),
        *(on_day("3/6", "-1x TEA", contact=address) for address in (CY, DI)),
        on_day("3/5"),
    ],
)
example(
    "cohort_retention",
    """
    2026-02-01 inferred 0 2 2 4.00 1.0
    2026-02-01 inferred 2 2 1 4.00 0.5
    """,
    [
        *(on_day(day, contact=ANN) for day in ("2/28", "4/1", "4/30")),
        on_day("1/5", "-1x TEA", contact=BO),
        on_day("2/1", contact=BO),
    ],
)
example(
    "measure_cube",
    """
    0 2026-02-23 N1 inferred 2.00 1 2.00 1 0 1
    0 2026-03-02 N1 inferred -2.00 0 - 0 1 1
    0 2026-03-02 N1 guest 20.00 1 20.00 1 0 0
    1 2026-02-23 N1 - 2.00 1 2.00 1 0 1
    1 2026-03-02 N1 - 18.00 1 20.00 1 1 1
    2 2026-02-23 - inferred 2.00 1 2.00 1 0 1
    2 2026-03-02 - inferred -2.00 0 - 0 1 1
    2 2026-03-02 - guest 20.00 1 20.00 1 0 0
    3 2026-02-23 - - 2.00 1 2.00 1 0 1
    3 2026-03-02 - - 18.00 1 20.00 1 1 1
    4 - N1 inferred 0.00 1 2.00 1 1 1
    4 - N1 guest 20.00 1 20.00 1 0 0
    5 - N1 - 20.00 2 11.00 2 1 1
    6 - - inferred 0.00 1 2.00 1 1 1
    6 - - guest 20.00 1 20.00 1 0 0
    7 - - - 20.00 2 11.00 2 1 1
    """,
    [
        on_day("3/1", contact=ANN),
        on_day("3/2", "-1x TEA", contact=ANN),
        on_day("3/2", "1x POT"),
    ],
)
example(
    "region_rollup",
    """
    2026-03-01 chain - - - 20.00 2 11.00
    2026-03-01 region QA1 - - 2.00 1 2.00
    2026-03-01 region QB2 - - 18.00 1 20.00
    2026-03-01 city QA1 Ashby - 2.00 1 2.00
    2026-03-01 city QB2 Ashby - 18.00 1 20.00
    2026-03-01 store QA1 Ashby N1 2.00 1 2.00
    2026-03-01 store QB2 Ashby N1 20.00 1 20.00
    2026-03-01 store QB2 Ashby S2 -2.00 0 -
    """,
    [
        make_sale("1"),
        make_sale("2", "1x POT", where=store(region="QB2")),
        make_sale("3", "-1x TEA", where=store("S2", region="QB2")),
    ],
)
example(
    "store_category_matrix",
    """
    N1 4.00 0.00 0.00 0.00 0.00 0.00 1.00 5.00
    S2 0.00 0.00 -3.50 0.00 0.00 0.00 0.00 0.00
    """,
    [
        make_sale("1", "2x TEA|1x JAM|1x ODD|1x NEW"),
        make_sale("2", "-1x BUN", where=SOUTH_STORE),
    ],
    catalog_feed=[*SAMPLE_CATALOG, ("JAM", "bakes - Jam", "5"), ("ODD", "Oddity", "1")],
)
example(
    "store_revenue_trend",
    """
    N1 2026-02-27 0.00 0.00 0.00 -
    N1 2026-02-28 -2.00 -2.00 -2.00 -
    N1 2026-03-01 0.00 -2.00 0.00 -
    N1 2026-03-02 0.00 -2.00 0.00 -
    N1 2026-03-03 0.00 -2.00 0.00 -
    N1 2026-03-04 0.00 -2.00 0.00 -
    N1 2026-03-05 0.00 -2.00 0.00 -
    N1 2026-03-06 0.00 -2.00 0.00 -
    N1 2026-03-07 4.00 4.00 4.00 300.0
    """,
    [on_day("2/27", "0x TEA"), on_day("2/28", "-1x TEA"), on_day("3/7", "2x TEA")],
)
example(
    "store_sales_gaps",
    """
    N1 2026-03-05 2026-03-07 3 False
    S2 2026-03-09 2026-03-11 3 True
    """,
    [
        *map(on_day, ["3/1", "3/4", "3/8", "3/11"]),
        on_day("3/8", "-1x TEA", where=SOUTH_STORE),
    ],
)
example(
    "weekday_hour_profile",
    """
    N1 1 8 1 2.00 0.5 True
    N1 1 9 1 2.00 0.5 False
    N1 7 2 1 2.00 1.0 True
    """,
    [
        make_sale(sale_time, at=sale_time)
        for sale_time in ("3/2/2026 9:59", "3/8/2026 2:30", "3/9/2026 8:00")
    ],
)
example(
    "signup_targets",
    """
    bo@m.example N1 2 2.00 2026-03-03 09:00:00 1
    cy@m.example N1 1 2.00 2026-03-02 09:00:00 2
    """,
    [
        *(on_day("3/2", contact=address) for address in (ANN, CY, None)),
        on_day("3/2", contact=BO, where=SOUTH_STORE),
        on_day("3/3", contact=BO),
        *(
            on_day("3/4", "-1x TEA", contact=address, where=SOUTH_STORE)
            for address in (BO, DI)
        ),
    ],
    loyalty_feed=[make_loyalty_record(ANN)],
)
example(
    "return_value",
    """
    N1 Brews 8.00 2.00 1 25.0
    N1 Bakes 0.00 0.00 0 -
    S2 Gear 0.00 20.00 1 -
    """,
    [
        make_sale("1", "4x TEA"),
        make_sale("2", "-1x TEA|1x BUN|-1x BUN"),
        make_sale("3", "-1x POT", where=SOUTH_STORE),
    ],
)
example(
    "hidden_return_value",
    """
    TEA 2 3 6.00
    UNKNOWN_ITEM 1 1 0.00
    """,
    [
        make_sale("1", "3x TEA|-1x TEA"),
        make_sale("2", "2x TEA|-5x TEA|-1x BUN"),
        make_sale("3", "1x NEW|-1x OLD"),
    ],
)
example(
    "tier_breakdown",
    """
    total - - 27.50 4 6.88
    tier Tin - 20.00 1 20.00
    tier None - 7.50 3 2.50
    type Tin member 20.00 1 20.00
    type None inferred 4.00 2 2.00
    type None guest 3.50 1 3.50
    """,
    [
        make_sale("1", "1x POT", contact=ANN),
        *(make_sale(n, contact=BO) for n in "23"),
        make_sale("4", "1x BUN"),
    ],
    loyalty_feed=[make_loyalty_record(ANN, tier="tin")],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a result future per selected example. The queries are small, so run them concurrently."""

    def run_example(name, data_dir):
        write_feed_folder(data_dir, **EXAMPLES[name][0])
        return discover_queries()[name](spark.newSession(), str(data_dir)).collect()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    rows = [
        ["-" if value is None else str(value) for value in row]
        for row in results[name].result()
    ]
    expected = [line.strip() for line in EXAMPLES[name][1].strip().splitlines()]
    assert sorted(map(" ".join, rows)) == sorted(expected)
