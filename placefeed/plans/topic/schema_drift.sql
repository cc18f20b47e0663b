WITH objects AS (
    SELECT msg_time, unnest(['', 'user.', 'place.', 'coordinates.', 'entities.']) AS prefix,
        unnest([doc, doc -> 'user', doc -> 'place', doc -> 'coordinates', doc -> 'entities'])
            AS body
    FROM topic_payloads
    WHERE id IS NOT NULL
),
members AS (
    SELECT msg_time, prefix || member.key AS path, member.type <> 'NULL' AS has_value
    FROM (SELECT * FROM objects WHERE json_type(body) = 'OBJECT'), json_each(body) AS member
)
SELECT path,
    path IN (
        'created_at', 'id', 'id_str', 'text', 'source', 'truncated', 'in_reply_to_status_id',
        'in_reply_to_status_id_str', 'in_reply_to_user_id', 'in_reply_to_user_id_str',
        'in_reply_to_screen_name',
        'user', 'user.id', 'user.id_str', 'user.name', 'user.screen_name', 'user.location',
        'user.url', 'user.description', 'user.protected', 'user.verified', 'user.followers_count',
        'user.friends_count', 'user.listed_count', 'user.favourites_count', 'user.statuses_count',
        'user.created_at', 'user.profile_banner_url', 'user.profile_image_url_https',
        'user.default_profile', 'user.default_profile_image', 'user.withheld_in_countries',
        'user.withheld_scope', 'user.geo_enabled',
        'coordinates', 'coordinates.coordinates', 'coordinates.type',
        'place', 'place.country', 'place.country_code', 'place.full_name', 'place.place_type',
        'place.url',
        'quoted_status_id', 'quoted_status_id_str', 'is_quote_status', 'quote_count',
        'reply_count', 'retweet_count', 'favorite_count',
        'entities', 'entities.user_mentions', 'entities.hashtags', 'entities.media',
        'entities.urls', 'entities.symbols',
        'favorited', 'retweeted', 'possibly_sensitive', 'filter_level', 'lang'
    ) AS declared,
    count(*) AS records, count(*) FILTER (has_value) AS filled,
    timezone('UTC', min(msg_time)) AS first_seen, timezone('UTC', max(msg_time)) AS last_seen
FROM members
GROUP BY path
