SELECT field,
    row_number() OVER (PARTITION BY field ORDER BY round(mean_income, 4) DESC, label)::INT AS place,
    label, n_rows, mean_income
FROM (
    SELECT field, coalesce(label, number::INT::VARCHAR) AS label, count(*) AS n_rows,
        avg(realrinc) AS mean_income
    FROM cleaned_cells WHERE field NOT IN ('year', 'realrinc', 'occ10') GROUP BY ALL
)
WHERE label IS NOT NULL QUALIFY place <= 5
