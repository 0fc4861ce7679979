SELECT field, label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM survey_train) AS share
FROM train_cells WHERE is_label GROUP BY field, label
