SELECT hour_start,
    count(*) FILTER (arrival <= hour_start + INTERVAL 70 MINUTE) AS on_time,
    count(*) FILTER (arrival > hour_start + INTERVAL 70 MINUTE) AS late,
    max(arrival) AS last_received
FROM (SELECT hour_start, timezone('UTC', received_at) AS arrival FROM posts)
WHERE hour_start IS NOT NULL
GROUP BY hour_start
