SELECT customer_id, first_name, last_name, email FROM customer_accounts
