-- The version of each transaction that was accepted before the newest delivery.
SELECT tx_id, min(version) AS version
FROM sound_till_rows
WHERE delivered_on < (SELECT max(delivered_on) FROM till_feed)
GROUP BY tx_id
