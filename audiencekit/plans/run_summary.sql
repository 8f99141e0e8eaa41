-- Run summary of every past run in the delivery log (one feature on one day); live rows count as queued.
WITH o AS (
  SELECT feature AS campaign, strftime(created_at, '%Y-%m-%d') AS run_id, job_id,
    CASE WHEN lower(trim(status)) IN ('queued', 'sending', 'sent') THEN 'queued'
         WHEN lower(trim(status)) = 'skipped' THEN 'skipped'
         WHEN lower(trim(status)) IN ('failed', 'dead_letter') THEN 'failed' END AS outcome
  FROM delivery_logs
), c AS (
  SELECT campaign, run_id,
    count(DISTINCT CASE WHEN outcome = 'queued' THEN job_id END)::BIGINT AS queued,
    count(DISTINCT CASE WHEN outcome = 'skipped' THEN job_id END)::BIGINT AS skipped,
    count(DISTINCT CASE WHEN outcome = 'failed' THEN job_id END)::BIGINT AS publish_failed
  FROM o WHERE outcome IS NOT NULL GROUP BY campaign, run_id
)
SELECT campaign, run_id, queued, skipped, publish_failed,
  CASE WHEN publish_failed > 0 THEN 'failed' ELSE 'ok' END AS state,
  publish_failed = 0 AND queued + skipped + publish_failed = 0 AS nobody_eligible
FROM c
