-- Every till row with its fault. `version` numbers the sound rows of an id, the winner first.
SELECT *, if(fault IS NULL, row_number() OVER (
    PARTITION BY tx_id, fault
    ORDER BY delivered_on DESC, items_sold DESC, raw_time DESC, raw_contact DESC NULLS LAST,
        store_metadata DESC, raw_id DESC
), NULL) AS version
FROM (
    SELECT *, CASE
        WHEN coalesce(tx_id, '') = '' THEN 'missing_id'
        WHEN sale_timestamp IS NULL THEN 'bad_time'
        WHEN store_id || city || region IS NULL THEN 'bad_store'
        WHEN items_sold IS NULL OR len([t FOR t IN tokens IF t.quantity IS NULL]) > 0
            THEN 'bad_basket'
    END AS fault
    FROM till_rows
)
