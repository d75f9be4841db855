-- Once every target row has arrived: the declared violations.
{{violations_declared}}
