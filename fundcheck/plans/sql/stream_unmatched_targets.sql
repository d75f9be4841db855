-- Target rows with no source row on the raw key.
{{unmatched_target_rows}}
