-- The trip fields of every Topic1 message. DuckDB's JSON is laxer than strict JSON, and takes
-- the first of a repeated member, so members are searched from the end.
WITH checked AS (
    SELECT
        *,
        (
            json_valid(msg_value)
            AND regexp_matches(msg_value, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
            )
        ) IS TRUE AS is_object,
        CASE WHEN is_object THEN msg_value END AS object
    FROM trip_messages
    WHERE topic = 'Topic1'
),
members AS (
    SELECT
        *,
        list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM checked
)
SELECT
    * EXCLUDE (object, names, texts),
    texts[list_position(names, 'trip_id')] AS trip_id,
    texts[list_position(names, 'start_time')] AS start_time,
    texts[list_position(names, 'bikeid')] AS bikeid,
    texts[list_position(names, 'tripduration')] AS tripduration,
    texts[list_position(names, 'from_station_name')] AS from_station_name,
    texts[list_position(names, 'to_station_name')] AS to_station_name
FROM members
