SELECT *
FROM totals_by_day
LEFT JOIN (
    SELECT day, station AS topStartStation, count AS topStartTripCount
    FROM ranked_departures
    WHERE rank = 1
) USING (day)
LEFT JOIN (
    SELECT day, list({'station': station, 'count': count} ORDER BY rank) AS topStations
    FROM ranked_traffic
    WHERE rank <= 3
    GROUP BY day
) USING (day)
