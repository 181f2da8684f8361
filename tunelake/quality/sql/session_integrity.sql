-- Gaps and repeats among each session's item numbers.
SELECT user_id, session_id, count(*) AS events, count(*) - count(item) AS unnumbered, min(item) AS first_item,
       max(item) AS last_item, count(*) FILTER (jump > 1) AS gaps, count(item) - count(DISTINCT item) AS repeats,
       (first_item = 0 AND unnumbered = 0 AND gaps = 0 AND repeats = 0) IS TRUE AS intact
FROM (
    SELECT user_id, session_id, item_in_session AS item,
           item::HUGEINT - lag(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS jump
    FROM {all_events}
    WHERE session_id IS NOT NULL
)
GROUP BY user_id, session_id
