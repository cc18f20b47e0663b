SELECT line_id,
    CASE WHEN regexp_full_match(
        field[1], '[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
    ) THEN timezone('UTC', try_strptime(field[1][5:], '%b %d %H:%M:%S %z %Y'))
    END AS event_time,
    field[16] AS screen_name, field[4] AS text, field[56] AS hashtags, field[37] AS coordinates,
    field[41] AS country, field[42] AS country_code, field[19] AS location
FROM (SELECT line_id, string_split(line, ',') AS field FROM delimited_lines)
WHERE field[42] = 'UA'
