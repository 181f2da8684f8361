-- The five most played songs of each 24-hour window that starts at a multiple of six hours.
SELECT epoch_ms(slot * 21600000) AS window_start, epoch_ms((slot + 4) * 21600000) AS window_end,
       (row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, artist, song))::INTEGER AS position,
       artist, song, count(*) AS plays
FROM (
    SELECT ts // 21600000 - unnest([0, 1, 2, 3]) AS slot, artist, song
    FROM {listens}
    WHERE event_time IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
GROUP BY slot, artist, song
QUALIFY position <= 5
