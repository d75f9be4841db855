-- Reimbursement payments whose target funding code is not R05.
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_as_run}}) v
WHERE rule_no = 4
