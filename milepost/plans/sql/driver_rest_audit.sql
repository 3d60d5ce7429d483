WITH driven AS (
    SELECT driver, steps.truck_id, epoch_us(from_ts) AS opens, epoch_us(event_ts) AS closes,
           max(epoch_us(event_ts)) OVER (
               PARTITION BY driver ORDER BY from_ts, steps.truck_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM steps
    JOIN state_periods period ON period.truck_id = steps.truck_id AND changed_at <= from_ts AND from_ts < superseded_at
    WHERE moving AND driver IS NOT NULL
), numbered AS (
    SELECT *, greatest(closes - greatest(opens, reached), 0) AS driving,
           count(*) FILTER (opens - reached >= 36e9) OVER (PARTITION BY driver ORDER BY opens, truck_id) AS duty
    FROM driven
), metered AS (
    SELECT *, (sum(driving) OVER (PARTITION BY driver, duty ORDER BY opens, truck_id) - 39600000000)::BIGINT AS excess
    FROM numbered
)
SELECT driver, make_timestamp(min(opens)) AS start_ts, make_timestamp(max(closes)) AS end_ts,
       count(DISTINCT truck_id) AS trucks, sum(driving) / 1e6 AS driving_seconds,
       max(opens - reached) FILTER (duty > 0) / 1e6 AS rest_before_seconds,
       CASE WHEN max(excess) > 0 THEN make_timestamp(min(closes - excess) FILTER (excess >= 0 AND driving > 0)) END
           AS limit_ts
FROM metered
GROUP BY driver, duty
