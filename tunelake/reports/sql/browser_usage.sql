-- Page views per browser and operating system.
WITH clients AS (
    SELECT useragent, coalesce(nullif(trim(browser, ' '), ''), 'Unknown') AS browser_name,
           coalesce(nullif(trim(os, ' '), ''), 'Unknown') AS os_name
    FROM user_agents
    QUALIFY row_number() OVER (PARTITION BY useragent ORDER BY browser_name, os_name) = 1
)
SELECT coalesce(browser_name, 'Unknown') AS browser, coalesce(os_name, 'Unknown') AS os, count(*) AS views,
       count(DISTINCT user_id) AS users, count(*) FILTER (status >= 400) AS errors, errors / views AS error_rate,
       count(*) / (SELECT count(*) FROM page_view_events) AS view_share
FROM page_view_events LEFT JOIN clients ON useragent = user_agent
GROUP BY browser, os
