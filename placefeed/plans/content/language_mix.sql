WITH shares AS (
    SELECT country_code, day, coalesce(lang, 'und') AS lang, count(*) AS posts,
        count(*) / sum(count(*)) OVER (PARTITION BY country_code, day) AS share
    FROM posts
    WHERE day IS NOT NULL
    GROUP BY country_code, day, coalesce(lang, 'und')
)
SELECT *, (
    SELECT max(CASE WHEN yesterday.lang = today.lang THEN yesterday.share ELSE 0 END)
    FROM shares AS yesterday
    WHERE yesterday.country_code IS NOT DISTINCT FROM today.country_code
        AND yesterday.day = today.day - 1
) AS previous_share
FROM shares AS today
