SELECT file_name, field,
    count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'whole') AS n_whole,
    count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
        WHEN n_whole > 0 THEN 'int' ELSE 'empty' END AS inferred
FROM (
    SELECT *, CASE WHEN f IS NULL THEN 'null'
        WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') AND TRY_CAST(f AS INT) IS NOT NULL THEN 'whole'
        WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(f AS DOUBLE)) THEN 'decimal'
        ELSE 'text' END AS kind
    FROM (
        SELECT file_name, unnest(v[2:]) AS f,
            unnest(['year', 'realrinc', 'age', 'occ10', 'occrecode', 'prestg10', 'childs',
                'wrkstat', 'gender', 'educcat', 'maritalcat']) AS field
        FROM records
    )
)
GROUP BY file_name, field
