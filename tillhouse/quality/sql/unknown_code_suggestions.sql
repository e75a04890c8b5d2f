-- DuckDB counts edits in bytes, so this agrees with the query for codes in ASCII.
SELECT item_code, transactions, net_units, best.code AS suggested_code,
    best.edits::INTEGER AS edit_distance
FROM (
    SELECT *, (
        SELECT min(
            {'edits': levenshtein(sold.item_code, listed.item_code), 'code': listed.item_code}
        )
        FROM stg_catalog AS listed
        WHERE listed.item_code <> '' AND levenshtein(sold.item_code, listed.item_code) <= 2
    ) AS best
    FROM (
        SELECT item_code, count(*) AS transactions, coalesce(sum(quantity), 0)::BIGINT AS net_units
        FROM (
            SELECT tx_id, sold_code AS item_code, TRY_CAST(sum(quantity) AS INTEGER) AS quantity
            FROM version_tokens
            WHERE version = 1
            GROUP BY ALL
        )
        ANTI JOIN stg_catalog USING (item_code)
        GROUP BY ALL
    ) AS sold
)
