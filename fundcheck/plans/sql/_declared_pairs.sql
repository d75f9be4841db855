-- Pairs whose source row meets a declared scope, with that rule and its code.
SELECT s.rule_no, c.ttc, s.PayeeID, s.PaymentID, s.TransactionCode,
       s.AccountFunding AS source_funding, s.PaymentAmount AS source_amount, s.PaymentDate AS source_date,
       pre.TransactionCategory, pre.TransactionType, pre.AccountFunding AS target_funding,
       pre.source_file AS target_file
FROM ({{_declared_source}}) s
JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
JOIN preprocessed pre
  ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
