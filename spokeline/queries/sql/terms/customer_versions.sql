-- Version 2 has the edits before 2024-11-15, and version 3 has all.
WITH deciding AS (
    SELECT *
    FROM (
        SELECT *, unnest(if(edited_at < '2024-11-15', [2, 3], [3])) AS version_no
        FROM customer_edits
    )
    WHERE customer_id IS NOT NULL AND edit_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY version_no, customer_id ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
SELECT *
FROM (SELECT unnest([1, 2, 3])::BIGINT AS version_no, * FROM customer_accounts)
ANTI JOIN deciding USING (version_no, customer_id)
UNION ALL
SELECT version_no, customer_id, first_name, last_name, email
FROM deciding
WHERE edit_type = 'upsert'
