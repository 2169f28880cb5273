-- Highest version of every catalog product, all columns unchanged.
SELECT product_id, version, name, category, brand, list_price, currency, valid_from
FROM (
  SELECT DISTINCT * FROM product_catalog
) c
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY version DESC) = 1
