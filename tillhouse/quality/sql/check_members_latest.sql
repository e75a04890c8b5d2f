SELECT cust_email AS problem_id,
    CASE
        WHEN NOT bool_or(is_valid) THEN if(bool_or(was_member), 'member without Silver email', NULL)
        WHEN NOT bool_or(was_member)
            OR max(updated_at) FILTER (was_member) <> max(updated_at) FILTER (is_valid)
            THEN 'missing or stale member'
    END AS problem
FROM (
    SELECT cust_email, updated_at,
        delivered_on < max(delivered_on) OVER ()
            AND cust_email NOT IN ('__guest__', '__unknown__') AS was_member,
        updated_at IS NOT NULL AND tier IN ('Gold', 'Silver', 'None') AS is_valid
    FROM loyalty_rows
)
WHERE cust_email IS NOT NULL
GROUP BY cust_email
HAVING problem IS NOT NULL
