-- Every till row, raw and cleaned, with its basket as a list of parsed tokens.
WITH opened AS (
    SELECT *,
        trim(sale_timestamp, ' ') AS time_text,
        nullif(lower(trim(customer_contact, ' ')), '') AS contact,
        if(json_valid(store_metadata), store_metadata, NULL) AS store,
        store ->> '$.city' AS raw_city,
        [upper(w[1]) || w[2:] FOR w IN string_split(lower(raw_city), ' ') IF w <> ''] AS city_words,
        [
            regexp_extract(
                trim(piece, ' '),
                '^(-?[0-9]+)[[:space:]]*[xX][[:space:]]+([^[:space:]]+)$',
                ['digits', 'code']
            )
            FOR piece IN string_split(items_sold, '|')
        ] AS matches
    FROM till_feed
)
SELECT tx_id AS raw_id, sale_timestamp AS raw_time, customer_contact AS raw_contact, raw_city,
    items_sold, store_metadata, delivered_on,
    trim(tx_id, ' ') AS tx_id,
    CASE
        WHEN time_text LIKE '%0000%' THEN NULL
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d?'
            THEN try_strptime(time_text, '%m/%d/%Y %H:%M')
        WHEN time_text SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
    END AS sale_timestamp,
    contact AS customer_contact,
    CASE
        WHEN contact IS NULL THEN 'guest'
        WHEN contact NOT LIKE '_%@_%._%' OR regexp_matches(contact, '@.*@|[[:space:]]')
            THEN 'invalid'
        ELSE 'email'
    END AS contact_type,
    CASE contact_type
        WHEN 'email' THEN contact
        WHEN 'guest' THEN '__guest__'
        ELSE '__unknown__'
    END AS customer_id,
    trim(store ->> '$.store_id', ' ') AS store_id,
    array_to_string(city_words, ' ') AS city,
    upper(trim(store ->> '$.region', ' ')) AS region,
    [
        {'item_code': nullif(upper(m.code), ''), 'quantity': TRY_CAST(m.digits AS INTEGER)}
        FOR m IN matches
    ] AS tokens
FROM opened
