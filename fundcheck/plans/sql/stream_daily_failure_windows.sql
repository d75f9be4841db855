-- Declared violations per UTC day of target load time.
SELECT CAST(date_trunc('day', loaded_at) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', loaded_at) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       CAST(rule_no AS INTEGER) AS rule_no, CAST(count(*) AS BIGINT) AS flagged
FROM (SELECT s.rule_no, pre.loaded_at
      FROM ({{_declared_source}}) s
      JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
      JOIN preprocessed pre
        ON s.PayeeID = pre.PayeeID AND s.PaymentID = pre.PaymentID AND s.TransactionCode = pre.TransactionCode
      WHERE split_part(pre.AccountFunding, '.', 3) <> c.ttc) v
GROUP BY 1, 2, 3
