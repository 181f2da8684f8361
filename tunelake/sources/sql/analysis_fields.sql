-- Each analysis line with its fields as text and as numbers; both are null unless there are exactly 30.
SELECT line_id, len(parts) AS field_count, fields,
       list_transform(fields, lambda text: CASE
           WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
       END) AS numbers
FROM (
    SELECT line_id, string_split(line, chr(9)) AS parts, CASE WHEN len(parts) = 30 THEN parts END AS fields
    FROM analysis_lines
)
