-- The six sellability profiles of the campaigns, one row per passing (profile, item).
WITH p AS (
  SELECT c.item_id, lower(trim(c.status)) AS st, c.name, c.is_admin_only, ip.po_deadline,
         (c.is_available = 1 AND c.stock > 0 AND coalesce(c.is_adult, 0) <> 1) AS base
  FROM catalog_items c LEFT JOIN item_products ip ON ip.item_id = c.item_id
), f AS (
  SELECT *, base AND (po_deadline IS NULL OR po_deadline >= CAST(TIMESTAMP '{as_of}' AS DATE)) AS open
  FROM p
)
SELECT DISTINCT profile, item_id FROM (
  SELECT 'base' AS profile, item_id FROM f WHERE base
  UNION ALL SELECT 'open', item_id FROM f WHERE open
  UNION ALL SELECT 'open_unsold', item_id FROM f WHERE open AND st <> 'sold_out'
  UNION ALL SELECT 'ready', item_id FROM f WHERE base AND st = 'ready'
  UNION ALL SELECT 'ready_or_po', item_id FROM f WHERE open AND st IN ('ready', 'po')
  UNION ALL SELECT 'public_ready', item_id FROM f
    WHERE base AND st = 'ready' AND coalesce(is_admin_only, 0) <> 1 AND lower(name) NOT LIKE '%wakeari%'
)
