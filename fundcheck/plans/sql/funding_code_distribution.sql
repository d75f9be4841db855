-- Per declared rule and target segment 3: in-scope pairs and their share.
SELECT CAST(rule_no AS INTEGER) AS rule_no, segment3, n_pairs,
       CAST(n_pairs AS DOUBLE) / sum(n_pairs) OVER (PARTITION BY rule_no) AS share
FROM (SELECT rule_no, split_part(target_funding, '.', 3) AS segment3, CAST(count(*) AS BIGINT) AS n_pairs
      FROM ({{_declared_pairs}}) p
      GROUP BY rule_no, split_part(target_funding, '.', 3)) g
