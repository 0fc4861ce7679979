SELECT row_id, max(flags) FILTER (field = 'occrecode') AS occrecode_flags,
    max(flags) FILTER (field = 'wrkstat') AS wrkstat_flags,
    max(flags) FILTER (field = 'educcat') AS educcat_flags,
    max(flags) FILTER (field = 'maritalcat') AS maritalcat_flags
FROM (
    SELECT row_id, field, CASE WHEN label IS NOT NULL
        THEN list_transform(coalesce(levels, []), lambda one: (one = label)::INT) END AS flags
    FROM cells LEFT JOIN (
        SELECT field, list(DISTINCT label ORDER BY label) AS levels
        FROM train_cells WHERE label IS NOT NULL GROUP BY field
    ) USING (field)
    WHERE source = 'test'
)
GROUP BY row_id
