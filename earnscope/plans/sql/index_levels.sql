SELECT row_id, max(code) FILTER (field = 'occrecode') AS occrecode_code,
    max(code) FILTER (field = 'wrkstat') AS wrkstat_code,
    max(code) FILTER (field = 'gender') AS gender_code,
    max(code) FILTER (field = 'educcat') AS educcat_code,
    max(code) FILTER (field = 'maritalcat') AS maritalcat_code
FROM (
    SELECT row_id, field, if(
        label IS NULL, NULL, dense_rank() OVER (PARTITION BY field ORDER BY label NULLS LAST)
    )::INT AS code
    FROM train_cells WHERE is_label
)
GROUP BY row_id
