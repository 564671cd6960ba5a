SELECT
    station_id,
    station_name,
    count(*) AS use_count,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen,
    row_number() OVER (
        PARTITION BY station_id ORDER BY count(*) DESC, regexp_replace(station_name, $utf16_order)
    ) = 1 AS is_main
FROM named_station_uses
WHERE is_valid AND started_at IS NOT NULL
GROUP BY station_id, station_name
