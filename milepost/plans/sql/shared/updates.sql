SELECT DISTINCT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at)
FROM truck_updates
WHERE truck_id IS NOT NULL
