SELECT source, pattern, count(*) AS n_rows,
    length(replace(pattern, '1', ''))::INT AS n_missing_fields
FROM (
    SELECT source, concat(*COLUMNS(* EXCLUDE (source))) AS pattern
    FROM (
        SELECT source, (COLUMNS(* EXCLUDE (source, row_id)) IS NOT NULL)::INT
        FROM (FROM surveys UNION ALL SELECT 'train_with_income', * FROM paid)
    )
)
GROUP BY source, pattern
