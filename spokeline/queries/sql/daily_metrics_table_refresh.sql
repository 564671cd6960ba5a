SELECT *
FROM metrics_by_day
JOIN (
    SELECT
        day,
        CASE
            WHEN max(loaded_at) < '2024-12-01' THEN 'kept'
            WHEN min(loaded_at) < '2024-12-01' THEN 'updated'
            ELSE 'inserted'
        END AS refresh_action
    FROM valid_trips
    GROUP BY day
) USING (day)
