SELECT * EXCLUDE (changed_at)
FROM truck_states
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY changed_at DESC) = 1
