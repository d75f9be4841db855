-- Delivered source records with the declared code in the third part of their funding.
WITH payment AS (SELECT * FROM ({{_parsed_records}}) r WHERE feed = 'source'),
coded AS (
  SELECT s.*, c.ttc, string_split(s.AccountFunding, '.') AS parts
  FROM ({{_declared_source}}) s LEFT JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no)
SELECT file_name, line_no, PayeeID, PaymentID, TransactionCode, TransactionType, TransactionCategory,
       CASE WHEN ttc IS NULL OR AccountFunding IS NULL THEN AccountFunding
            ELSE concat_ws('.', parts[1], coalesce(parts[2], ''), ttc)
                 || CASE WHEN len(parts) > 3 THEN '.' || array_to_string(parts[4:], '.') ELSE '' END
       END AS AccountFunding,
       PaymentAmount, PaymentDate, CAST(rule_no AS BIGINT) AS rule_no
FROM coded
