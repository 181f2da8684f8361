-- Every analysis line with its main values and the position of its strongest pitch.
SELECT line_id, field_count::INTEGER AS field_count, field_count = 30 AS well_formed,
       nullif(fields[2], '') AS song_id, nullif(fields[30], '') AS track_id, numbers[4] AS duration,
       numbers[5] AS loudness, numbers[26] AS tempo, TRY_CAST(trunc(numbers[1]) AS INTEGER) AS sample_rate,
       TRY_CAST(trunc(numbers[28]) AS INTEGER) AS time_signature,
       CASE WHEN list_max(numbers[7:18]) IS NOT NULL THEN list_position(numbers[7:18], list_max(numbers[7:18])) - 1 END
           AS strongest_key
FROM {analysis_fields}
