-- Per declared violation: the expected code and the funding with segment 3 replaced by it.
SELECT v.rule_no, v.PayeeID, v.PaymentID, v.TransactionCode, v.target_funding, c.ttc AS expected_code,
       array_to_string(list_concat(
           list_concat(string_split(v.target_funding, '.')[1:2],
                       list_transform(range(greatest(2 - len(string_split(v.target_funding, '.')), 0)), lambda x: '')),
           [c.ttc],
           string_split(v.target_funding, '.')[4:]), '.') AS corrected_funding
FROM ({{violations_declared}}) v
JOIN ({{_declared_codes}}) c ON c.rule_no = v.rule_no
