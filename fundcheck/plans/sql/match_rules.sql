-- Each source row with the declared rule whose scope it meets.
SELECT PayeeID, PaymentID, TransactionCode, CAST(rule_no AS BIGINT) AS rule_no
FROM ({{_declared_source}}) s
WHERE rule_no IS NOT NULL
