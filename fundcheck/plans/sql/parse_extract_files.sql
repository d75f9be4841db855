-- Records of every delivered file, parsed by the file's own header.
{{_parsed_records}}
