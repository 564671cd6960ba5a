WITH counts AS (
    SELECT version_no, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
    FROM customer_versions
    GROUP BY version_no
)
SELECT
    version_no,
    if(version_no > 1, 'kept', 'expired') AS status,
    if(version_no > 1, coalesce(row_count, 0), NULL) AS row_count,
    if(version_no > 1, coalesce(customer_count, 0), NULL) AS customer_count
FROM range(1, 4) AS written (version_no)
LEFT JOIN counts USING (version_no)
