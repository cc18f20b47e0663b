WITH taken AS (
    SELECT author_id, day, source,
        epoch(event_time - lag(event_time) OVER (PARTITION BY author_id ORDER BY event_time)) AS gap
    FROM posts
    WHERE author_id IS NOT NULL AND event_time IS NOT NULL
),
accounts AS (
    SELECT author_id, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share,
        count(DISTINCT day) AS active_days, median(gap) AS median_gap
    FROM taken
    GROUP BY author_id
    QUALIFY count(*) >= 4 * avg(count(*)) OVER ()
),
sources AS (
    SELECT author_id, source AS top_source
    FROM taken
    WHERE source IS NOT NULL
    GROUP BY author_id, source
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, source) = 1
)
SELECT * FROM accounts LEFT JOIN sources USING (author_id)
