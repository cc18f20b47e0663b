-- Terms that the statements of all queries may use.
WITH
raw_payloads AS NOT MATERIALIZED (
    SELECT 'topic' AS origin, partition_no, msg_offset, msg_time, msg_value,
        try(decode(msg_value)) AS payload
    FROM topic_records
    WHERE topic = 'tweets'
    UNION ALL BY NAME
    SELECT 'feed' AS origin, line_id, received_at, payload FROM feed_lines
),
-- doc is null unless the payload is a well-formed JSON object.
payload_objects AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            THEN payload::JSON END AS doc
    FROM raw_payloads
),
-- Numbers and flags are cast from their JSON spelling, so a quoted one becomes null.
post_fields AS NOT MATERIALIZED (
    SELECT *,
        try_cast(nullif(regexp_extract((doc -> 'id')::VARCHAR, '^-?\d+$'), '') AS BIGINT) AS id,
        try_cast((doc -> '$.user.id')::VARCHAR AS BIGINT) AS author_id,
        doc ->> 'created_at' AS created_at,
        doc ->> 'text' AS text,
        doc ->> 'lang' AS lang,
        doc ->> '$.user.screen_name' AS screen_name,
        doc ->> '$.user.location' AS location,
        doc ->> '$.place.country' AS country,
        doc ->> '$.place.country_code' AS country_code,
        from_json(doc -> '$.entities.hashtags', '[{"text": "VARCHAR"}]') AS hashtags,
        from_json(doc -> '$.coordinates.coordinates', '["FLOAT"]') AS point
    FROM payload_objects
    UNION ALL BY NAME
    SELECT 'archive' AS origin, id, author_id, received_at, created_at, text, lang, source,
        in_reply_to_status_id, quoted_status_id, entities, place,
        author.screen_name AS screen_name, author.location AS location,
        place.country AS country, place.country_code AS country_code,
        place.full_name AS place_name, entities.hashtags AS hashtags,
        coordinates.coordinates AS point
    FROM post_archive
    QUALIFY row_number() OVER (PARTITION BY id) = 1
),
described AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(
            created_at, '[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
        ) THEN timezone('UTC', try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))
        END AS event_time,
        event_time::DATE AS day,
        date_trunc('hour', event_time) AS hour_start,
        CASE WHEN abs(point[1]) <= 180 AND abs(point[2]) <= 90 THEN point[1] END AS lon,
        CASE WHEN lon IS NOT NULL THEN point[2] END AS lat,
        lon BETWEEN '22.0856083513'::FLOAT AND '40.0807890155'::FLOAT
            AND lat BETWEEN '44.3614785833'::FLOAT AND '52.3350745713'::FLOAT AS in_home_box,
        list_distinct([lower(tag.text) FOR tag IN coalesce(hashtags, [])]) AS tags,
        regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}_]+') AS tokens,
        CASE WHEN hashtags IS NOT NULL
            THEN coalesce(list_aggregate([tag.text FOR tag IN hashtags], 'string_agg', ','), '')
        END AS hashtags_text,
        {
            'event_time': event_time,
            'screen_name': left(screen_name, 50),
            'text': left(text, 200),
            'hashtags': left(hashtags_text, 50),
            'coordinates': lon::DOUBLE::DECIMAL(9, 6) || ',' || lat::DOUBLE::DECIMAL(9, 6),
            'country': left(country, 50),
            'country_code': left(country_code, 50),
            'location': left(location, 50)
        } AS served
    FROM post_fields
),
topic_payloads AS (SELECT * FROM described WHERE origin = 'topic'),
feed_payloads AS (SELECT * FROM described WHERE origin = 'feed'),
posts AS (SELECT * FROM described WHERE origin = 'archive'),
post_tags AS (SELECT *, unnest(tags) AS tag FROM posts),
token_weights AS (
    SELECT lower(term) AS token, arg_max(weight, entry_id) AS weight
    FROM sentiment_lexicon
    WHERE term IS NOT NULL AND weight IS NOT NULL
    GROUP BY ALL
),
post_scores AS (
    SELECT id, coalesce(sum(weight), 0) AS score
    FROM (SELECT id, unnest(list_append(tokens, NULL)) AS token FROM posts)
    LEFT JOIN token_weights USING (token)
    GROUP BY id
),
group_positions AS (
    SELECT group_name, topic, partition_no, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
stored_by_id AS (SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM serving_by_id)
