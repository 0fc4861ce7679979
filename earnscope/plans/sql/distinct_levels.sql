SELECT field, count(*) AS n_distinct, bool_or(number IS NULL AND label IS NULL) AS has_missing
FROM (SELECT DISTINCT field, number, label FROM train_cells) GROUP BY field
