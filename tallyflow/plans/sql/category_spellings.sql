-- uses: transactions
-- Raw spellings of each normalised category, sorted, with the number of transactions.
SELECT lower(trim(productCategory, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category_key, list_sort(list(DISTINCT productCategory)) AS spellings,
       count(*) AS transactions
FROM current_tx WHERE productCategory IS NOT NULL GROUP BY 1
