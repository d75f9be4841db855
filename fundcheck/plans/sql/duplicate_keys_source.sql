-- Keys held by more than one source row: rows, distinct rows, distinct loads.
SELECT PayeeID, PaymentID, TransactionCode, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (TransactionType, TransactionCategory, AccountFunding, PaymentAmount, PaymentDate,
                            source_file, loaded_at)) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_loads
FROM payment
WHERE PayeeID IS NOT NULL AND PaymentID IS NOT NULL AND TransactionCode IS NOT NULL
GROUP BY PayeeID, PaymentID, TransactionCode
HAVING count(*) > 1
