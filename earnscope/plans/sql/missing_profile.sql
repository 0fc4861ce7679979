WITH described AS (
    SELECT gap.field AS missing_field, other.*
    FROM train_cells AS gap JOIN train_cells AS other USING (row_id) SEMI JOIN paid USING (row_id)
    WHERE gap.field IN ('childs', 'prestg10') AND gap.number IS NULL
)
FROM (
    SELECT missing_field, field,
        unnest(['n_missing', 'mean', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
        unnest(list_concat([count(*) - count(number) - count(label), avg(number)],
            quantile_cont(number, [0, 0.25, 0.5, 0.75, 1]))) AS figure
    FROM described GROUP BY missing_field, field
) WHERE figure IS NOT NULL
UNION ALL
SELECT missing_field, field, 'level:' || label, count(*)
FROM described WHERE label IS NOT NULL GROUP BY ALL
