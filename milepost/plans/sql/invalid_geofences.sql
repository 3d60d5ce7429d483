SELECT fence_id, fence_name, kind, lat_min, lat_max, lon_min, lon_max,
       CASE WHEN coalesce(isnan(lat_min) OR isnan(lat_max) OR isnan(lon_min) OR isnan(lon_max), true)
            THEN 'missing edge'
            WHEN lat_min >= lat_max THEN 'latitudes not ascending'
            WHEN lon_min >= lon_max THEN 'longitudes not ascending' END AS problem
FROM geofences
WHERE problem IS NOT NULL
