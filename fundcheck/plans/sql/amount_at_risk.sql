-- Per declared rule: flagged pairs, their parsed source amount, unparsed ones.
WITH v AS (
  SELECT rule_no,
         CASE WHEN regexp_full_match(replace(replace(source_amount, ' ', ''), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN CAST(replace(replace(source_amount, ' ', ''), ',', '') AS DECIMAL(38, 2)) END AS amount
  FROM ({{_declared_pairs}}) p
  WHERE split_part(target_funding, '.', 3) <> ttc)
SELECT CAST(c.rule_no AS INTEGER) AS rule_no,
       CAST(count(v.rule_no) AS BIGINT) AS flagged,
       CAST(coalesce(sum(v.amount), 0) AS DECIMAL(20, 2)) AS amount,
       CAST(count(v.rule_no) FILTER (WHERE v.amount IS NULL) AS BIGINT) AS unparsed
FROM ({{_declared_codes}}) c
LEFT JOIN v ON v.rule_no = c.rule_no
GROUP BY c.rule_no
