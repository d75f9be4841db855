-- Every delivered record once.
{{parse_extract_files}}
