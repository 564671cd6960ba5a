SELECT * EXCLUDE (version_no) FROM customer_versions WHERE version_no = 3
