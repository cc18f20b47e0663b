SELECT 'tweets' AS topic, NULL::VARCHAR AS msg_key, payload
FROM feed_payloads
WHERE list_has_any(tokens, ['btc', 'ada']) OR list_has_any(tags, ['btc', 'eth', 'ada'])
