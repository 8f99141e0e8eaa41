-- Display catalog: items with exactly one product row, links, primary image and kind.
WITH one AS (SELECT item_id FROM item_products GROUP BY item_id HAVING count(*) = 1),
imgs AS (SELECT item_id, unnest(images) AS img FROM catalog_items),
prim AS (
  SELECT item_id, img.path AS path FROM (
    SELECT item_id, img, row_number() OVER (PARTITION BY item_id ORDER BY img.sequence NULLS LAST, img.image_id NULLS LAST) AS rn
    FROM imgs WHERE img IS NOT NULL) WHERE rn = 1
)
SELECT c.item_id, c.name, c.status, ip.price, ip.series_id, coalesce(ip.series_name, '') AS series_name,
  ip.category_id, coalesce(ip.category_name, '') AS category_name, coalesce(ip.manufacturer_name, '') AS manufacturer,
  'https://shop.example/items/' || c.item_id || '/' AS url,
  CASE WHEN prim.path IS NULL THEN '' ELSE 'https://cdn.shop.example/' || prim.path || '.webp' END AS image_url,
  CASE WHEN c.character_name IS NULL OR c.character_name = '' THEN 'series' ELSE 'character' END AS kind
FROM catalog_items c
JOIN item_products ip ON ip.item_id = c.item_id
JOIN one ON one.item_id = c.item_id
LEFT JOIN prim ON prim.item_id = c.item_id
