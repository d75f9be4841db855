-- With the catalog as shipped, the declared violations.
SELECT CAST(rule_no AS BIGINT) AS rule_no, PayeeID, PaymentID, TransactionCategory, TransactionType,
       TransactionCode, target_funding, source_funding
FROM ({{violations_declared}}) v
