-- Each catalog version valid until the next version of the same product starts.
SELECT product_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       list_price
FROM (SELECT DISTINCT product_id, version, valid_from, list_price FROM product_catalog) c
