SELECT *
FROM stored_by_id
WHERE NOT EXISTS (
    SELECT 1
    FROM payload_objects
    WHERE origin = 'feed' AND (doc -> '$.delete.status.id')::VARCHAR = stored_by_id.id::VARCHAR
)
