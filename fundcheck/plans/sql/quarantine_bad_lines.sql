-- Records with an unclosed quote or a field count unlike their header's.
SELECT feed, file_name, line_no, line, CAST(len(raw) AS INTEGER) AS n_fields,
       CAST(len(header) AS INTEGER) AS n_header,
       CASE WHEN open_quote THEN 'open_quote'
            WHEN len(raw) < len(header) THEN 'too_few' ELSE 'too_many' END AS reason
FROM ({{_parsed_lines}}) p
WHERE open_quote OR len(raw) <> len(header)
