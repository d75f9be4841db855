-- Declared violations with no code or account limit: all of them.
{{violations_declared}}
