-- H deductions whose target funding code is not MH1.
SELECT PaymentID, TransactionCategory, TransactionType, TransactionCode, target_funding, source_funding
FROM ({{violations_as_run}}) v
WHERE rule_no = 11
