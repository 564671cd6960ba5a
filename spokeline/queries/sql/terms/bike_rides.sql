SELECT *
FROM timed_trips
WHERE regexp_matches(bikeid, $not_blank)
QUALIFY row_number() OVER (
    PARTITION BY bikeid, started_at ORDER BY loaded_at DESC, load_id DESC, row_no DESC
) = 1
