SELECT coalesce(field, 'all_cells') AS field, count(*) AS n_cells,
    count(*) - count(number) - count(label) AS n_missing,
    round_even(10000 * n_missing / n_cells, 0) / 100 AS percent_missing
FROM train_cells GROUP BY ROLLUP (train_cells.field)
