SELECT truck_id, (row_number() OVER history)::INT AS version_no, make, model, capacity_lbs, home_depot, region, driver,
       nullif(changed_at, TIMESTAMP '-infinity') AS valid_from, lead(changed_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *, [make, model, capacity_lbs::VARCHAR, home_depot, region, driver] AS attributes
    FROM truck_states
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY truck_id ORDER BY changed_at)
)
WINDOW history AS (PARTITION BY truck_id ORDER BY changed_at)
