-- Tax-free payments as the catalog declares them, flagged when not R03.
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_declared}}) v
WHERE rule_no = 2
