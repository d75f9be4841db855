-- Per declared rule: source rows in scope, pairs in scope, flagged, NULL funding.
WITH c AS ({{_declared_codes}}),
src AS (SELECT rule_no, count(*) AS n FROM ({{_declared_source}}) s WHERE rule_no IS NOT NULL GROUP BY rule_no),
p AS (SELECT rule_no, count(*) AS pairs,
             count(*) FILTER (WHERE split_part(target_funding, '.', 3) <> ttc) AS flagged,
             count(*) FILTER (WHERE target_funding IS NULL) AS nulls
      FROM ({{_declared_pairs}}) x GROUP BY rule_no)
SELECT CAST(c.rule_no AS INTEGER) AS rule_no, CAST(coalesce(src.n, 0) AS BIGINT) AS source_in_scope,
       CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs_in_scope, CAST(coalesce(p.flagged, 0) AS BIGINT) AS flagged,
       CAST(coalesce(p.nulls, 0) AS BIGINT) AS null_funding
FROM c LEFT JOIN src ON src.rule_no = c.rule_no LEFT JOIN p ON p.rule_no = c.rule_no
