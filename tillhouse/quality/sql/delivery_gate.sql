-- Per delivery and Silver table, the failures of each of its error-level checks as a list. Lines
-- are netted per key and made from their header's row, so they are never repeated or orphaned.
WITH checked AS (
    SELECT delivered_on, ['dim_item', 'fct_order_items', 'fct_orders'] AS feeds_into,
        [count(*) - count(item_code), count(*) - count(item_category),
        count(*) - count(item_category_sub),
            count(*) - count(unit_price), count(DISTINCT item_code) FILTER (copies > 1)] AS failures
    FROM (
        SELECT *, count(*) OVER (PARTITION BY delivered_on, item_code) AS copies
        FROM listed_lines
        WHERE delivered_on IS NOT NULL
    )
    GROUP BY delivered_on
    UNION ALL
    SELECT delivered_on, ['dim_customer'],
        [
            count(*) - count(updated_at),
            count(DISTINCT tier) FILTER (tier NOT IN ('Gold', 'Silver', 'None'))
        ]
    FROM loyalty_rows
    GROUP BY delivered_on
    UNION ALL
    SELECT delivered_on, ['dim_customer', 'dim_store', 'dim_date', 'fct_order_items', 'fct_orders'],
        [count(*) - count(tx_id), count(*) - count(sale_timestamp), count(*) - count(store_id),
            count(DISTINCT tx_id) FILTER (copies > 1)]
    FROM (SELECT *, count(*) OVER (PARTITION BY delivered_on, tx_id) AS copies FROM till_rows)
    GROUP BY delivered_on
    UNION ALL
    SELECT delivered_on, ['fct_order_items', 'fct_orders'],
        [count(*) - count(tx_id), count(*) - count(item_code), count(*) - count(quantity)]
    FROM net_repeated_lines
    GROUP BY delivered_on
), per_table AS (
    SELECT delivered_on, table_name,
        [
            n
                FOR n IN flatten(
                    list(if(list_contains(feeds_into, table_name), failures, []))
                ) IF n > 0
        ] AS failed
    FROM checked,
        (
            SELECT unnest(
                [
                    'dim_item', 'dim_customer', 'dim_store', 'dim_date', 'fct_order_items',
                    'fct_orders'
                ]
            ) AS table_name
        )
    GROUP BY delivered_on, table_name
)
SELECT delivered_on, table_name, len(failed)::INTEGER AS failed_checks,
    coalesce(list_sum(failed), 0)::BIGINT AS failures, len(failed) > 0 AS held_back
FROM per_table
