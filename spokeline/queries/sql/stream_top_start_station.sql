-- trips: topic_trips
SELECT day, station AS topStartStation, count AS tripCount FROM ranked_departures WHERE rank = 1
