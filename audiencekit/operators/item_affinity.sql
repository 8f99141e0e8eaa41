-- Per customer, open item and series: total stored weight and last action time.
WITH {views}
SELECT user_id, item_id, series_id, weight, last_action_at FROM affinity
