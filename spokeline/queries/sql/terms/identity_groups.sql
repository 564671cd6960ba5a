WITH RECURSIVE pairs AS (
    SELECT station_id, station_name, count(*) AS uses FROM named_station_uses GROUP BY ALL
),
reach AS (
    SELECT station_id, station_id AS other_id FROM pairs
    UNION
    SELECT reach.station_id, namesake.station_id
    FROM reach
    JOIN pairs ON pairs.station_id = reach.other_id
    JOIN pairs AS namesake USING (station_name)
),
grouped AS (
    SELECT *, sum(uses) OVER (PARTITION BY station_name) AS name_uses
    FROM pairs
    JOIN (
        SELECT station_id, min_by(other_id, regexp_replace(other_id, $utf16_order)) AS group_id
        FROM reach
        GROUP BY station_id
    ) USING (station_id)
)
SELECT
    station_id,
    station_name,
    group_id,
    first_value(station_name) OVER (
        PARTITION BY group_id ORDER BY name_uses DESC, regexp_replace(station_name, $utf16_order)
    ) AS group_name,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped
