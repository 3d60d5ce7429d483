SELECT truck_id, event_ts, latitude, longitude,
       NULL::VARCHAR AS _source_file, NULL::TIMESTAMP AS _ingested_at, NULL::TIMESTAMP AS _processed_at,
       nullif(concat_ws(',', if(truck_id IS NULL, 'truck_id', NULL), if(event_ts IS NULL, 'event_ts', NULL),
                        if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL)),
              '') AS violations
FROM stored_positions
