SELECT line_id, id, payload
FROM feed_payloads
WHERE ('0x' || left(md5(id || ':42'), 8))::BIGINT < 0.1 * 2 ** 32
