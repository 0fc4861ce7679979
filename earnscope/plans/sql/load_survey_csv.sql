SELECT v[1]::BIGINT AS row_id, whole[2] AS year,
    CASE WHEN regexp_full_match(v[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(v[3] AS DOUBLE)) THEN TRY_CAST(v[3] AS DOUBLE) END AS realrinc,
    whole[4] AS age, whole[5] AS occ10, v[6] AS occrecode, whole[7] AS prestg10, whole[8] AS childs,
    v[9] AS wrkstat, v[10] AS gender, v[11] AS educcat, v[12] AS maritalcat
FROM (
    SELECT v, list_transform(
        v, lambda f: if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), TRY_CAST(f AS INT), NULL)
    ) AS whole
    FROM records
)
