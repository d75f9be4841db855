-- Per target file: rows, rows in a pair, pairs and declared violations.
WITH t AS (SELECT row_number() OVER () AS tid, * FROM preprocessed),
pairs AS (
  SELECT t.tid, t.source_file, s.rule_no, c.ttc, t.AccountFunding
  FROM t
  JOIN ({{_declared_source}}) s
    ON s.PayeeID = t.PayeeID AND s.PaymentID = t.PaymentID AND s.TransactionCode = t.TransactionCode
  LEFT JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no)
SELECT t.source_file,
       CAST(count(*) AS BIGINT) AS target_rows,
       CAST(count(*) FILTER (WHERE pp.n > 0) AS BIGINT) AS paired_rows,
       CAST(coalesce(sum(pp.n), 0) AS BIGINT) AS pairs,
       CAST(coalesce(sum(pp.flagged), 0) AS BIGINT) AS flagged
FROM t
LEFT JOIN (SELECT tid, count(*) AS n,
                  count(*) FILTER (WHERE split_part(AccountFunding, '.', 3) <> ttc) AS flagged
           FROM pairs GROUP BY tid) pp ON pp.tid = t.tid
GROUP BY t.source_file
