SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY truck_id ORDER BY changed_at) AS superseded_at
FROM truck_states
