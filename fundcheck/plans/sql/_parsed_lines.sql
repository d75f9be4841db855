-- Data records of the delivered files with raw fields, values and header.
WITH l AS (
  SELECT feed, file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM extract_lines),
h AS (
  SELECT file_name, string_split(text, chr(9)) AS header FROM l WHERE line_no = 1),
r AS (
  SELECT feed, file_name, line_no, line,
         regexp_extract_all(text || chr(9), '("(?:[^"]|"")*"?[^\t]*|[^\t]*)\t', 1) AS raw
  FROM l WHERE line_no > 1 AND NOT regexp_full_match(text, ' *'))
SELECT r.*, coalesce(h.header, []) AS header,
       list_transform(r.raw, lambda f: nullif(CASE WHEN starts_with(f, '"')
                                       THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                                       ELSE f END, '')) AS vals,
       list_bool_or(list_transform(r.raw, lambda f: starts_with(f, '"')
                    AND NOT contains(regexp_replace(f[2:], '""', '', 'g'), '"'))) AS open_quote
FROM r LEFT JOIN h USING (file_name)
