SELECT day, avgTripDurationSec FROM totals_by_day
