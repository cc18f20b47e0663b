SELECT line_id, timezone('UTC', received_at)::DATE AS ingest_date, payload
FROM feed_lines
