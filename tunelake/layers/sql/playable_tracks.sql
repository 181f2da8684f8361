-- Each pair of an analysis line and a listen count line with the same track.
SELECT fields[30] AS track_id, nullif(fields[2], '') AS song_id, nullif(counted[2], '') AS artist_name,
       nullif(counted[3], '') AS title, TRY_CAST(trunc(numbers[4] * 1000) AS BIGINT) AS duration_ms,
       numbers[5] AS loudness, numbers[26] AS tempo
FROM {analysis_fields}
JOIN (SELECT string_split(line, chr(9)) AS counted FROM listen_count_lines) ON fields[30] = counted[1]
WHERE len(counted) = 5 AND counted[1] <> ''
