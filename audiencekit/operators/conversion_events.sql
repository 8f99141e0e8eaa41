-- Pre-order to ready conversions in the 7 days before the run time.
SELECT log_id, item_id, created_at FROM stock_logs
WHERE lower(description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
  AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY AND created_at < TIMESTAMP '{as_of}'
