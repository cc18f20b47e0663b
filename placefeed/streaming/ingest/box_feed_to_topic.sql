SELECT 'tweets' AS topic, NULL::VARCHAR AS msg_key, payload
FROM feed_payloads
WHERE in_home_box
