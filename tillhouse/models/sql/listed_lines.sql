-- The lines of the current catalog (no delivery date) and of its revisions, raw and cleaned.
WITH raw AS (
    SELECT item_code, description, unit_price, NULL::DATE AS delivered_on FROM catalog_feed
    UNION ALL
    SELECT item_code, description, unit_price, delivered_on FROM catalog_revisions
), marked AS (
    SELECT *,
        string_split(
            regexp_replace(trim(description, ' '), '[[:space:]][-|][[:space:]]', chr(1)), chr(1)
        ) AS halves,
        regexp_replace(unit_price, '[$[:space:]]', '', 'g') AS number
    FROM raw
)
SELECT item_code AS raw_code, description AS raw_description, unit_price AS raw_price, delivered_on,
    upper(trim(item_code, ' ')) AS item_code,
    if(len(halves) = 2, trim(halves[1], ' '), 'Unknown') AS item_category,
    trim(halves[-1], ' ') AS item_category_sub,
    if(
        regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'),
        TRY_CAST(number AS DECIMAL(10, 2)), NULL
    ) AS unit_price
FROM marked
