SELECT
    unnest(['customer_id', 'first_name', 'last_name', 'email']) AS column_name,
    unnest(range(1, 5)) AS column_no,
    unnest(['bigint', 'string', 'string', 'string']) AS data_type,
    true AS is_nullable,
    count(*) AS row_count,
    count(*) - unnest([count(customer_id), count(first_name), count(last_name), count(email)])
        AS null_count,
    unnest([NULL, max(length(first_name)), max(length(last_name)), max(length(email))])
        AS max_length
FROM customer_accounts
