-- uses: transactions
-- Each brand's share of units within its normalised category.
, per_brand AS (
  SELECT lower(trim(productCategory, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category, productBrand AS brand,
         count(*) AS transactions, sum(productQuantity) AS units
  FROM current_tx GROUP BY 1, 2
)
SELECT category, brand, transactions, units,
       CASE WHEN sum(units) OVER (PARTITION BY category) <> 0
            THEN units / sum(units) OVER (PARTITION BY category) END AS unit_share
FROM per_brand
