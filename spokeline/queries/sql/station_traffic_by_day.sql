SELECT day, station, count FROM ranked_traffic
