-- Each distinct failure that has at least five in the ten minutes up to it.
WITH failed AS (
    SELECT DISTINCT user_id, ts, event_time FROM {all_events} WHERE NOT success AND event_time IS NOT NULL
)
SELECT this.user_id, this.event_time AS alert_time, min(other.event_time) AS first_failure, count(*) AS failures
FROM failed AS this
JOIN failed AS other ON other.user_id = this.user_id AND this.ts - other.ts BETWEEN 0 AND 599999
GROUP BY ALL
HAVING count(*) >= 5
