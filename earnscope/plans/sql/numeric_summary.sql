SELECT field, count(number) AS n_values, count(*) - count(number) AS n_missing,
    min(number) AS minimum, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
    avg(number) AS mean, quantile_cont(number, 0.75) AS q3, max(number) AS maximum
FROM train_cells WHERE NOT is_label GROUP BY field
