-- Raw type and category values with counts, trimmed form and rule membership.
SELECT 'TransactionType' AS "column", TransactionType AS value, CAST(count(*) AS BIGINT) AS n_rows,
       trim(TransactionType, ' ') AS trimmed,
       coalesce(trim(TransactionType, ' ') IN ('A', 'D', 'N'), FALSE) AS in_rules
FROM payment GROUP BY TransactionType
UNION ALL
SELECT 'TransactionCategory', TransactionCategory, CAST(count(*) AS BIGINT),
       trim(TransactionCategory, ' '),
       coalesce(trim(TransactionCategory, ' ') = 'RECUR', FALSE)
FROM payment GROUP BY TransactionCategory
