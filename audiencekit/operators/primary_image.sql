-- First image of each item: smallest sequence, then smallest image id.
WITH imgs AS (
  SELECT item_id, unnest(images) AS img FROM catalog_items
)
SELECT item_id, img.image_id AS image_id, img.path AS path FROM (
  SELECT item_id, img, row_number() OVER (PARTITION BY item_id ORDER BY img.sequence NULLS LAST, img.image_id NULLS LAST) AS rn
  FROM imgs WHERE img IS NOT NULL
) WHERE rn = 1
