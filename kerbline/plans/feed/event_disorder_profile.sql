-- Rows behind, and too late for, the watermark of each candidate delay.
WITH timed AS (
    SELECT epoch_us(event_time) AS event_us,
        max(epoch_us(event_time)) OVER (
            ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_us
    FROM ride_events
    WHERE event_time IS NOT NULL
), delays AS (
    SELECT unnest([0, 10, 30, 60, 300, 900, 3600, 86400]) AS delay_s
)
SELECT delay_s, (SELECT count(*) FROM timed) AS row_count,
    (SELECT count(*) FROM timed WHERE latest_us - delay_s::BIGINT * 1000000
        > event_us) AS behind_rows,
    (SELECT count(*) FROM timed WHERE latest_us - delay_s::BIGINT * 1000000
        >= (floor(event_us / 300000000)::BIGINT + 1) * 300000000) AS sliding_late_rows,
    (SELECT count(*) FROM timed WHERE latest_us - delay_s::BIGINT * 1000000
        >= (floor(event_us / 3600000000)::BIGINT + 1) * 3600000000) AS hourly_late_rows
FROM delays
