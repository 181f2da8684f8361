-- Plays, listeners and listening time for every subset of state, level and gender.
SELECT grouping(state, level, gender)::INTEGER AS grouping_level, state, level, gender, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(play_ms), 0)::BIGINT AS play_ms
FROM (SELECT user_id, play_ms, coalesce(COLUMNS(['state', 'level', 'gender']), 'Unknown') FROM {listens})
WHERE user_id IS NOT NULL
GROUP BY CUBE (state, level, gender)
HAVING count(*) > 0
