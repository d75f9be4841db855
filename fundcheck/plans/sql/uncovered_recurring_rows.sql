-- Recurring source rows in no declared scope.
SELECT PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory, AccountFunding,
       PaymentAmount, PaymentDate, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM ({{_declared_source}}) s
WHERE cat = 'RECUR' AND rule_no IS NULL
