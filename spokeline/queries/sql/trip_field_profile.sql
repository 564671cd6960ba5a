SELECT
    field,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT regexp_matches(value, $not_blank)) AS blank_count,
    count(DISTINCT value) FILTER (regexp_matches(value, $not_blank)) AS distinct_count,
    coalesce(max(length(value)), 0) AS max_length
FROM raw_trips
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (load_id, row_no, loaded_at))))
GROUP BY field
