SELECT day, tripCount FROM totals_by_day
