-- Records of the delivered files, columns placed by each file's header.
SELECT feed, file_name, line_no,
       vals[list_position(header, 'PayeeID')] AS PayeeID,
       vals[list_position(header, 'PaymentID')] AS PaymentID,
       vals[list_position(header, 'TransactionCode')] AS TransactionCode,
       vals[list_position(header, 'TransactionType')] AS TransactionType,
       vals[list_position(header, 'TransactionCategory')] AS TransactionCategory,
       vals[list_position(header, 'AccountFunding')] AS AccountFunding,
       vals[list_position(header, 'PaymentAmount')] AS PaymentAmount,
       vals[list_position(header, 'PaymentDate')] AS PaymentDate
FROM ({{_parsed_lines}}) p
