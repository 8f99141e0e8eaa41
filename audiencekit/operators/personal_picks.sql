-- Best item of each customer's three strongest series by past actions.
WITH {views}
SELECT user_id, pos, series_id, item_id FROM picks
