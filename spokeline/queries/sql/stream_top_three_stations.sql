-- trips: topic_trips
SELECT day, rank, station, count FROM ranked_traffic WHERE rank <= 3
