-- Each file's header, the required columns it lacks and its record count.
WITH l AS (SELECT feed, file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM extract_lines),
h AS (SELECT feed, file_name, string_split(text, chr(9)) AS header FROM l WHERE line_no = 1),
c AS (SELECT file_name, count(*) AS records FROM l
      WHERE line_no > 1 AND NOT regexp_full_match(text, ' *') GROUP BY file_name)
SELECT h.feed, h.file_name, h.header,
       list_filter(['PayeeID', 'PaymentID', 'TransactionCode', 'TransactionType', 'TransactionCategory',
                    'AccountFunding'], lambda n: NOT list_contains(h.header, n)) AS missing,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records,
       len(list_filter(['PayeeID', 'PaymentID', 'TransactionCode', 'TransactionType', 'TransactionCategory',
                        'AccountFunding'], lambda n: NOT list_contains(h.header, n))) = 0 AS ok
FROM h LEFT JOIN c USING (file_name)
