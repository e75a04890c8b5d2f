-- A customer changed if the row that describes them now was not the best one before the delivery.
SELECT after.*, CASE
    WHEN before.customer_id IS NULL THEN 'inserted'
    WHEN before.customer_type = 'inferred' AND after.customer_type = 'member' THEN 'promoted'
    WHEN (before.full_name, before.tier, before.updated_at)
        IS DISTINCT FROM (after.full_name, after.tier, after.updated_at) THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM dim_customer AS after
LEFT JOIN (
    SELECT *
    FROM customer_candidates
    WHERE delivered_on IS NULL
        OR delivered_on < greatest(
            (SELECT max(delivered_on) FROM till_feed), (SELECT max(delivered_on) FROM loyalty_feed)
        )
    QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id)
) AS before ON before.customer_id = after.customer_id
