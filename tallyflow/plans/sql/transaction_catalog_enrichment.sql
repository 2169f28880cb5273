-- uses: transactions
-- Each current transaction with the catalog version valid at its transactionDate.
, versions AS (SELECT DISTINCT * FROM product_catalog),
matches AS (
  SELECT c.transactionId, v.version, v.list_price, lower(trim(v.category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS catalog_category, v.brand AS catalog_brand
  FROM current_tx c JOIN versions v ON v.product_id = c.productId AND v.valid_from <= c.transactionDate
  QUALIFY row_number() OVER (PARTITION BY c.transactionId ORDER BY v.valid_from DESC, v.version DESC) = 1
)
SELECT c.transactionId, c.productId, c.transactionDate, m.version, m.list_price, m.catalog_category, m.catalog_brand
FROM current_tx c LEFT JOIN matches m USING (transactionId)
