-- The user agent list with trimmed names and numbers.
SELECT useragent, browser, os, CASE WHEN isfinite(share) THEN share / 100 END AS share,
       TRY_CAST(trunc(weight) AS INTEGER) AS weight
FROM (
    SELECT nullif(useragent, '') AS useragent, trim(nullif(browser, ''), ' ') AS browser,
           trim(nullif(os, ''), ' ') AS os,
           TRY_CAST(regexp_extract(COLUMNS(['share', 'weight']), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE)
    FROM (SELECT *, replace("percent", '%', '') AS share FROM user_agents)
)
