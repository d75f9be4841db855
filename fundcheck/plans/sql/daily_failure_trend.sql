-- Per source payment date and declared rule: pairs in scope and flagged pairs.
SELECT payment_date, CAST(rule_no AS INTEGER) AS rule_no,
       CAST(count(*) AS BIGINT) AS in_scope,
       CAST(count(*) FILTER (WHERE split_part(target_funding, '.', 3) <> ttc) AS BIGINT) AS flagged
FROM (SELECT *,
             CASE WHEN regexp_full_match(source_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(source_date, '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(source_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(source_date, '%d/%m/%Y') AS DATE) END AS payment_date
      FROM ({{_declared_pairs}}) p) d
GROUP BY payment_date, rule_no
