-- Top ten skip reasons per run (feature, day) with the number of other reasons.
WITH s AS (
  SELECT feature, CAST(created_at AS DATE) AS run_date,
    CASE WHEN skip_reason IS NULL OR regexp_replace(skip_reason, '^\s+|\s+$', '', 'g') = '' THEN 'unknown'
         ELSE regexp_replace(skip_reason, '^\s+|\s+$', '', 'g') END AS reason
  FROM delivery_logs WHERE lower(status) = 'skipped'
), per AS (SELECT feature, run_date, reason, count(*) AS rows FROM s GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature, run_date ORDER BY rows DESC, reason) AS rank,
    count(*) OVER (PARTITION BY feature, run_date) AS n FROM per
)
SELECT feature, run_date, rank::INTEGER AS rank, reason, rows::BIGINT AS rows, greatest(n - 10, 0)::BIGINT AS remaining
FROM ranked WHERE rank <= 10
