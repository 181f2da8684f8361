-- The subscription changes that have a user, a level and a valid time.
SELECT *
FROM {all_events}
WHERE status_change_type = 'subscription_change' AND user_id IS NOT NULL AND level IS NOT NULL
  AND event_time IS NOT NULL
