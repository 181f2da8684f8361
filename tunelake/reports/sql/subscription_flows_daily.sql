-- The distinct status changes of each day by kind.
WITH changes AS (
    SELECT DISTINCT user_id, session_id, item_in_session, event_time, status_change_type, prev_level, level,
           CASE
               WHEN status_change_type IN ('profile_update', 'settings_change') THEN status_change_type
               WHEN status_change_type IS DISTINCT FROM 'subscription_change' THEN 'other'
               WHEN prev_level = 'free' AND level = 'paid' THEN 'upgrade'
               WHEN prev_level = 'paid' AND level = 'free' THEN 'downgrade'
               ELSE 'other'
           END AS kind
    FROM {all_events}
    WHERE topic = 'status_change_events' AND event_time IS NOT NULL
)
SELECT *, upgrades - downgrades AS net_upgrades,
       (sum(upgrades - downgrades) OVER (ORDER BY change_date))::BIGINT AS running_net
FROM (
    SELECT event_time::DATE AS change_date, count(*) FILTER (kind = 'upgrade') AS upgrades,
           count(*) FILTER (kind = 'downgrade') AS downgrades,
           count(*) FILTER (kind = 'profile_update') AS profile_updates,
           count(*) FILTER (kind = 'settings_change') AS settings_changes,
           count(*) FILTER (kind = 'other') AS other_changes
    FROM changes
    GROUP BY ALL
)
