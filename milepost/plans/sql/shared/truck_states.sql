-- The listed attributes since always, then one state per truck and time of change.
SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, TIMESTAMP '-infinity' AS changed_at
FROM truck_details
UNION ALL
SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, changed_at
FROM updates
QUALIFY row_number() OVER (PARTITION BY truck_id, changed_at ORDER BY update_id DESC) = 1
