-- The five artists with the most rows of the wide view in each state.
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, artist_name))::INTEGER AS position,
       artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM {wide_fact_view}
GROUP BY state, artist_name
QUALIFY position <= 5
