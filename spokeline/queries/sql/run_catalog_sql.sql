SELECT
    table_name,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(*) - count(id) AS null_ids
FROM (
    SELECT 'customer_accounts' AS table_name, customer_id::VARCHAR AS id FROM customer_accounts
    UNION ALL
    SELECT 'raw_trips', trip_id FROM raw_trips
)
GROUP BY table_name
