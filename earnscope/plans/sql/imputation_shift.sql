WITH sides AS (
    SELECT field, is_label, number, label,
        coalesce(number, m.pooled) AS new_number, coalesce(label, v.pooled) AS new_label
    FROM cleaned_cells
    LEFT JOIN mean_guesses AS m USING (row_id, field)
    LEFT JOIN voted_guesses AS v USING (row_id, field)
    WHERE field IN ('age', 'prestg10', 'childs', 'educcat', 'maritalcat')
)
SELECT field, unnest(['mean', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
    unnest(list_prepend(avg(number), quantile_cont(number, [0, 0.25, 0.5, 0.75, 1])))
        AS figure_before,
    unnest(list_prepend(avg(new_number), quantile_cont(new_number, [0, 0.25, 0.5, 0.75, 1])))
        AS figure_after
FROM sides WHERE NOT is_label GROUP BY field
UNION ALL
SELECT field, 'n_missing', count(*) - count(number) - count(label),
    count(*) - count(new_number) - count(new_label)
FROM sides GROUP BY field
UNION ALL
SELECT field, 'level:' || new_label, count(label), count(*)
FROM sides WHERE new_label IS NOT NULL GROUP BY ALL
