-- Each customer's fulfilled orders, oldest first, shown by their lowest-id line.
WITH {views}
SELECT user_id, order_id, pos, line_id, item_id, name, series_name, order_date, url, image_url FROM history
