-- Every delivered file: missing columns, records, quarantined and flagged ones.
WITH p AS MATERIALIZED ({{_parsed_lines}}),
files AS (
  SELECT l.feed, l.file_name, list_filter(
           ['PayeeID', 'PaymentID', 'TransactionCode', 'TransactionType', 'TransactionCategory', 'AccountFunding'],
           lambda c: NOT list_contains(coalesce(h.header, []), c)) AS missing
  FROM (SELECT DISTINCT feed, file_name FROM extract_lines) l
  LEFT JOIN (SELECT file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS header
             FROM extract_lines WHERE line_no = 1) h USING (file_name)),
r AS MATERIALIZED (
  SELECT p.feed, p.file_name, p.line_no, len(f.missing) = 0 AS accepted,
         p.open_quote OR len(p.raw) <> len(p.header) AS bad,
         vals[list_position(header, 'PayeeID')] AS PayeeID,
         vals[list_position(header, 'PaymentID')] AS PaymentID,
         vals[list_position(header, 'TransactionCode')] AS TransactionCode,
         vals[list_position(header, 'TransactionType')] AS TransactionType,
         vals[list_position(header, 'TransactionCategory')] AS TransactionCategory,
         vals[list_position(header, 'AccountFunding')] AS AccountFunding
  FROM p JOIN files f USING (file_name)),
payment AS (SELECT * FROM r WHERE feed = 'source' AND accepted AND NOT bad),
flagged AS MATERIALIZED (
  SELECT s.file_name AS source_file, t.file_name AS target_file, count(*) AS n
  FROM ({{_declared_source}}) s
  JOIN ({{_declared_codes}}) c ON c.rule_no = s.rule_no
  JOIN r t ON t.feed = 'target' AND t.accepted AND NOT t.bad
    AND s.PayeeID = t.PayeeID AND s.PaymentID = t.PaymentID AND s.TransactionCode = t.TransactionCode
  WHERE split_part(t.AccountFunding, '.', 3) <> c.ttc
  GROUP BY ALL)
SELECT f.feed, f.file_name, f.missing, len(f.missing) = 0 AS accepted,
       (SELECT count(*) FROM r WHERE r.file_name = f.file_name) AS records,
       (SELECT count(*) FROM r WHERE r.file_name = f.file_name AND bad) AS quarantined,
       (SELECT count(*) FROM r WHERE r.file_name = f.file_name AND accepted AND NOT bad) AS validated,
       CAST(coalesce((SELECT sum(n) FROM flagged g WHERE f.file_name IN (g.source_file, g.target_file)), 0) AS BIGINT)
         AS flagged
FROM files f
