-- Each hour's terminal with the most events, from the ride files.
SELECT * FROM terminal_hourly_counts
QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY ride_count DESC, terminal DESC) = 1
