SELECT * FROM moved_bikes
