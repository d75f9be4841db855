-- Flagged pairs per as-run check, zero included.
SELECT CAST(c.rule_no AS INTEGER) AS rule_no, c.rule_name,
       CAST(count(v.rule_no) AS BIGINT) AS failed
FROM ({{_declared_codes}}) c
LEFT JOIN ({{violations_as_run}}) v ON v.rule_no = c.rule_no
GROUP BY c.rule_no, c.rule_name
