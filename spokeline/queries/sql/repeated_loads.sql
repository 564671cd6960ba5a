WITH sized AS (
    SELECT load_id, row_no, value, count(*) OVER (PARTITION BY load_id) AS row_count
    FROM encoded_trips
)
SELECT
    later.load_id,
    earlier.load_id AS original_load_id,
    later.row_count,
    later.row_count = earlier.row_count AS is_complete
FROM sized AS later
JOIN sized AS earlier USING (row_no, value)
WHERE earlier.load_id < later.load_id
GROUP BY later.load_id, earlier.load_id, later.row_count, earlier.row_count
HAVING count(*) = later.row_count
QUALIFY row_number() OVER (PARTITION BY later.load_id ORDER BY earlier.load_id) = 1
