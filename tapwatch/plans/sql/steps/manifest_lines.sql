SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY line_no)::INT AS input_no,
    replace(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), '''', '') AS feature,
    contains(line, '''') AS is_quoted
FROM stored_models, unnest(string_split(manifest, chr(10))) WITH ORDINALITY AS lines (line, line_no)
WHERE feature NOT IN ('', 'class2')
