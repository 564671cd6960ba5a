WITH sides AS (
    SELECT *, 1 AS gain FROM customer_versions WHERE version_no > 1
    UNION ALL
    SELECT * REPLACE (version_no + 1 AS version_no), -1 FROM customer_versions WHERE version_no < 3
),
marked AS (
    SELECT *, count(DISTINCT gain) OVER (PARTITION BY version_no, customer_id) = 2 AS id_lasts
    FROM sides
)
SELECT
    version_no, customer_id, first_name, last_name, email,
    CASE
        WHEN sum(gain) > 0 THEN if(id_lasts, 'update_after', 'insert')
        ELSE if(id_lasts, 'update_before', 'delete')
    END AS change_type,
    abs(sum(gain))::BIGINT AS copies
FROM marked
GROUP BY version_no, customer_id, first_name, last_name, email, id_lasts
HAVING sum(gain) <> 0
