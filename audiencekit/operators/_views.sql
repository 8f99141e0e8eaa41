-- Shared definitions for the reference SQL of the queries: each query starts
-- with WITH {views}, ... and uses the names below.
contactable AS (
  SELECT user_id, email FROM app_users WHERE email IS NOT NULL AND trim(email) <> ''
),
one_product AS (
  SELECT item_id FROM item_products GROUP BY item_id HAVING count(*) = 1
),
image_rows AS (
  SELECT item_id, unnest(images) AS img FROM catalog_items
),
primary_path AS (
  SELECT item_id, img.path AS path FROM (
    SELECT item_id, img, row_number() OVER (PARTITION BY item_id ORDER BY img.sequence NULLS LAST, img.image_id NULLS LAST) AS rn
    FROM image_rows WHERE img IS NOT NULL) WHERE rn = 1
),
flags AS (
  SELECT c.*, lower(trim(c.status)) AS st,
    (c.is_available = 1 AND c.stock > 0 AND coalesce(c.is_adult, 0) <> 1) AS is_base
  FROM catalog_items c
),
catalog AS (
  SELECT f.item_id, f.name, f.status, f.st, f.view_count, f.updated_at, f.created_at, f.restocked_at,
    f.is_base, f.is_admin_only, f.character_name, f.discount_name, f.discount_price AS raw_discount_price,
    f.discount_qty, f.discount_start_date, f.discount_end_date,
    ip.price, ip.series_id, coalesce(ip.series_name, '') AS series_name, ip.category_id,
    coalesce(ip.category_name, '') AS category_name, coalesce(ip.manufacturer_name, '') AS manufacturer,
    ip.po_deadline, ip.po_down_payment, ip.cogs,
    'https://shop.example/items/' || f.item_id || '/' AS url,
    CASE WHEN pp.path IS NULL THEN '' ELSE 'https://cdn.shop.example/' || pp.path || '.webp' END AS image_url,
    f.is_base AND (ip.po_deadline IS NULL OR ip.po_deadline >= CAST(TIMESTAMP '{as_of}' AS DATE)) AS is_open
  FROM flags f
  JOIN item_products ip ON ip.item_id = f.item_id
  JOIN one_product op ON op.item_id = f.item_id
  LEFT JOIN primary_path pp ON pp.item_id = f.item_id
),
profiled AS (
  SELECT *,
    is_open AND st <> 'sold_out' AS is_open_unsold,
    is_base AND st = 'ready' AS is_ready,
    is_open AND st IN ('ready', 'po') AS is_ready_or_po,
    is_base AND st = 'ready' AND coalesce(is_admin_only, 0) <> 1 AND lower(name) NOT LIKE '%wakeari%' AS is_public_ready,
    CASE WHEN raw_discount_price > 0 AND raw_discount_price < price AND trim(discount_name) <> ''
              AND discount_qty > 0 AND discount_start_date <= CAST(TIMESTAMP '{as_of}' AS DATE)
              AND discount_end_date >= CAST(TIMESTAMP '{as_of}' AS DATE)
         THEN raw_discount_price ELSE 0 END AS discount_price,
    CASE WHEN upper(trim(status)) IN ('PO', 'LPO', 'BO', 'BPO') AND po_down_payment > 0 THEN po_down_payment ELSE 0 END AS down_payment,
    CASE WHEN cogs IS NULL OR price IS NULL OR price <= 0 THEN NULL ELSE CAST((price - cogs) * 100 AS DOUBLE) / price END AS margin
  FROM catalog
),
discount_rows AS (
  SELECT c.item_id, c.view_count, c.updated_at, c.created_at, ip.series_id,
    coalesce(trim(c.discount_name) <> '' AND c.discount_end_date >= CAST(TIMESTAMP '{as_of}' AS DATE), false) AS is_named,
    coalesce(trim(c.discount_name) <> '' AND c.discount_end_date >= CAST(TIMESTAMP '{as_of}' AS DATE)
      AND lower(trim(c.status)) = 'ready' AND ip.item_id IS NOT NULL
      AND c.discount_price > 0 AND c.discount_price < ip.price, false) AS is_sendable,
    c.discount_start_date = CAST(TIMESTAMP '{as_of}' AS DATE) AS is_today
  FROM catalog_items c LEFT JOIN item_products ip ON ip.item_id = c.item_id
),
orders_st AS (
  SELECT *, lower(trim(status)) AS st FROM shop_orders
),
paid_orders AS (
  SELECT * FROM orders_st WHERE st IS NOT NULL AND st NOT IN ('not paid', 'cancelled', 'canceled')
),
paid_loose_orders AS (
  SELECT * FROM orders_st WHERE st IS NOT NULL AND st NOT IN ('not paid', 'cancelled')
),
history AS (
  SELECT o.user_id, o.order_id,
    row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at, o.order_id)::INTEGER AS pos,
    fl.line_id, fl.item_id,
    coalesce(ci.name, 'Item') AS name,
    CASE WHEN ci.item_id IS NULL THEN '' ELSE coalesce(hp.series_name, '') END AS series_name,
    o.created_at AS order_date,
    CASE WHEN ci.item_id IS NULL THEN '' ELSE 'https://shop.example/items/' || fl.item_id || '/' END AS url,
    CASE WHEN hpp.path IS NULL THEN '' ELSE 'https://cdn.shop.example/' || hpp.path || '.webp' END AS image_url
  FROM orders_st o
  LEFT JOIN (SELECT DISTINCT ON (order_id) order_id, id AS line_id, item_id FROM order_lines ORDER BY order_id, id) fl
    ON fl.order_id = o.order_id
  LEFT JOIN catalog_items ci ON ci.item_id = fl.item_id
  LEFT JOIN (SELECT item_id, min(series_name) AS series_name FROM item_products GROUP BY item_id) hp ON hp.item_id = fl.item_id
  LEFT JOIN primary_path hpp ON hpp.item_id = fl.item_id
  WHERE o.st IN ('shipping', 'shipped')
),
scores AS (
  SELECT item_id, sum(CASE lower(trim(action)) WHEN 'view' THEN 1 WHEN 'wishlist' THEN 3 WHEN 'cart' THEN 5
                                            WHEN 'bought' THEN 10 ELSE 0 END)::BIGINT AS score
  FROM (SELECT DISTINCT ON (action_id) * FROM item_actions WHERE created_at > TIMESTAMP '{as_of}' - INTERVAL 14 DAY)
  GROUP BY item_id
  HAVING score > 0
),
most_viewed AS (
  SELECT row_number() OVER (ORDER BY view_count DESC NULLS LAST, updated_at DESC NULLS LAST, item_id)::INTEGER AS pos, item_id
  FROM catalog WHERE is_open
  QUALIFY pos <= 3
),
open_series AS (
  SELECT DISTINCT f.item_id, ip.series_id FROM flags f JOIN item_products ip ON ip.item_id = f.item_id
  WHERE f.is_base AND ip.series_id IS NOT NULL
    AND (ip.po_deadline IS NULL OR ip.po_deadline >= CAST(TIMESTAMP '{as_of}' AS DATE))
),
affinity AS (
  SELECT a.user_id, a.item_id, c.series_id, coalesce(sum(a.weight), 0)::BIGINT AS weight, max(a.created_at) AS last_action_at
  FROM (SELECT DISTINCT ON (action_id) * FROM item_actions) a
  JOIN open_series c ON c.item_id = a.item_id
  GROUP BY a.user_id, a.item_id, c.series_id
),
series_rank AS (
  SELECT user_id, series_id,
    row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, max(last_action_at) DESC, CAST(series_id AS VARCHAR) DESC) AS srank
  FROM affinity GROUP BY user_id, series_id
),
picks AS (
  SELECT s.user_id, s.srank::INTEGER AS pos, s.series_id,
    (SELECT a.item_id FROM affinity a WHERE a.user_id = s.user_id AND a.series_id = s.series_id
     ORDER BY a.weight DESC, a.last_action_at DESC, a.item_id DESC LIMIT 1) AS item_id
  FROM series_rank s WHERE s.srank <= 3
)
