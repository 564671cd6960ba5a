SELECT
    translate(
        regexp_replace(email, $padding), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS row_count,
    min(customer_id) AS first_customer_id
FROM customer_accounts
WHERE customer_id IS NOT NULL AND regexp_matches(email, $not_blank)
GROUP BY ALL
HAVING customer_count > 1
