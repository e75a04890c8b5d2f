-- Every loyalty record, raw and cleaned.
WITH worded AS (
    SELECT *,
        string_split(lower(full_name), ',') AS pieces,
        coalesce(pieces[2] || ' ', '') || pieces[1] AS turned_name,
        [upper(w[1]) || w[2:] FOR w IN string_split(turned_name, ' ') IF w <> ''] AS name_words,
        [upper(w[1]) || w[2:] FOR w IN string_split(lower(tier), ' ') IF w <> ''] AS tier_words,
        trim(updated_at, ' ') AS time_text
    FROM loyalty_feed
)
SELECT cust_email AS raw_email, full_name AS raw_name, tier AS raw_tier, updated_at AS raw_time,
    delivered_on,
    nullif(nullif(lower(trim(cust_email, ' ')), ''), 'null') AS cust_email,
    array_to_string(name_words, ' ') AS full_name,
    if(len(tier_words) > 0, array_to_string(tier_words, ' '), 'None') AS tier,
    CASE
        WHEN time_text LIKE '0000%' THEN NULL
        WHEN time_text SIMILAR TO '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?)?)?'
            THEN TRY_CAST(time_text AS TIMESTAMP)
    END AS updated_at
FROM worded
