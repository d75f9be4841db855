-- Declared violations against the merged current target.
SELECT CAST(s.rule_no AS INTEGER) AS rule_no, s.PayeeID, pre.PaymentID, pre.TransactionCategory,
       pre.TransactionType, pre.TransactionCode,
       pre.AccountFunding AS target_funding, s.AccountFunding AS source_funding
FROM ({{_declared_source}}) s
JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
JOIN ({{upsert_current_target}}) pre
  ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
WHERE split_part(pre.AccountFunding, '.', 3) <> c.ttc
