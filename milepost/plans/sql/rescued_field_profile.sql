WITH parsed AS (
    SELECT *, CASE WHEN json_valid(_rescued_data) AND ltrim(_rescued_data) LIKE '{%' THEN _rescued_data END AS body
    FROM bronze_backlog
    WHERE _rescued_data IS NOT NULL
), fields AS (
    SELECT truck_id, _ingested_at, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM parsed
    UNION ALL
    SELECT truck_id, _ingested_at, '', 'malformed' FROM parsed WHERE body IS NULL
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS n, count(DISTINCT truck_id) AS trucks,
       min(_ingested_at) AT TIME ZONE 'UTC' AS first_seen, max(_ingested_at) AT TIME ZONE 'UTC' AS last_seen
FROM fields
GROUP BY ALL
