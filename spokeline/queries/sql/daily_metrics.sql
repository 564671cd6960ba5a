SELECT * FROM metrics_by_day
