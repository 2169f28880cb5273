-- List price change from each catalog version to the next, in percent.
SELECT product_id, version, valid_from, previous_price, list_price,
       CASE WHEN previous_price <> 0 THEN (list_price - previous_price) / previous_price * 100 END AS change_pct
FROM (
  SELECT product_id, version, valid_from, list_price,
         lag(list_price) OVER (PARTITION BY product_id ORDER BY version) AS previous_price
  FROM (SELECT DISTINCT * FROM product_catalog) c
) v
WHERE previous_price IS NOT NULL
