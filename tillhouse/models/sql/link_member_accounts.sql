-- Compares all accounts of a mailbox or name pairwise, and follows the links to their closure.
WITH RECURSIVE named AS (
    SELECT DISTINCT cust_email AS address, nullif(full_name, '') AS full_name,
        replace(split_part(split_part(cust_email, '@', 1), '+', 1), '.', '') || '@'
            || split_part(cust_email, '@', 2) AS mailbox,
        [
            cust_email[:i - 1] || cust_email[i + 1:] FOR i IN range(1, length(cust_email) + 1)
        ] AS shortened
    FROM loyalty_rows
    WHERE cust_email LIKE '_%@_%._%' AND cust_email NOT LIKE '%@%@%'
        AND NOT regexp_matches(cust_email, '[[:space:]]')
), links AS (
    SELECT a.address, b.address AS other
    FROM named AS a JOIN named AS b USING (mailbox)
    UNION
    SELECT a.address, b.address
    FROM named AS a JOIN named AS b USING (full_name)
    WHERE list_contains(a.shortened, b.address) OR list_contains(b.shortened, a.address)
        OR len([pair FOR pair IN list_zip(a.shortened, b.shortened) IF pair[1] = pair[2]]) > 0
), reached AS (
    SELECT address, other FROM links
    UNION
    SELECT reached.address, links.other FROM reached JOIN links ON links.address = reached.other
)
SELECT address AS cust_email, min(other) AS person_id, count(*) AS accounts
FROM reached
GROUP BY ALL
