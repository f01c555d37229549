-- The busiest terminal of each closed hour.
SELECT * FROM stream_terminal_hourly_counts
QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY ride_count DESC, terminal DESC) = 1
