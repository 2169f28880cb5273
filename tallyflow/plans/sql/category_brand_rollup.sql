-- uses: transactions
-- Transactions and units per category and brand, with category subtotals and a grand total.
SELECT CAST(CASE grouping(category, brand) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       category, brand, count(*) AS transactions, sum(productQuantity) AS units
FROM (SELECT lower(trim(productCategory, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category, productBrand AS brand, productQuantity FROM current_tx) t
GROUP BY ROLLUP (category, brand)
