-- Combinations of values with the most declared violations above the usual rate.
WITH judged AS (
  SELECT rule_no::INTEGER AS rule_no, PayeeID, target_file AS source_file, split_part(target_funding, '.', 1) AS fund,
         split_part(target_funding, '.', 2) AS department,
         CASE WHEN split_part(target_funding, '.', 3) <> ttc THEN 1 ELSE 0 END AS failed
  FROM ({{_declared_pairs}}) p WHERE target_funding IS NOT NULL),
whole AS (SELECT count(*)::HUGEINT AS n, sum(failed)::HUGEINT AS f FROM judged),
found AS (
  SELECT *, flagged * n - judged * f AS exact
  FROM (SELECT rule_no, PayeeID, source_file, fund, department, count(*) AS judged, sum(failed)::BIGINT AS flagged
        FROM judged GROUP BY CUBE (rule_no, PayeeID, source_file, fund, department)) c, whole
  WHERE flagged * n > judged * f),
kept AS (
  SELECT * FROM found c WHERE NOT EXISTS (
    SELECT 1 FROM found w
    WHERE w.exact >= c.exact
      AND (w.rule_no IS NULL OR w.rule_no = c.rule_no) AND (w.PayeeID IS NULL OR w.PayeeID = c.PayeeID)
      AND (w.source_file IS NULL OR w.source_file = c.source_file) AND (w.fund IS NULL OR w.fund = c.fund)
      AND (w.department IS NULL OR w.department = c.department)
      AND (w.rule_no, w.PayeeID, w.source_file, w.fund, w.department)
          IS DISTINCT FROM (c.rule_no, c.PayeeID, c.source_file, c.fund, c.department)))
SELECT (row_number() OVER (ORDER BY exact DESC, rule_no NULLS FIRST, PayeeID NULLS FIRST, source_file NULLS FIRST,
                           fund NULLS FIRST, department NULLS FIRST))::INTEGER AS rank,
       rule_no, PayeeID, source_file, fund, department, judged, flagged, exact::DOUBLE / n::DOUBLE AS excess
FROM kept ORDER BY rank LIMIT 100
