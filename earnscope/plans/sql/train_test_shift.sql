SELECT field, category,
    count(*) FILTER (counts AND source = 'train') AS n_train,
    count(*) FILTER (counts AND source = 'test') AS n_test,
    n_train / (SELECT nullif(count(*), 0) FROM survey_train) AS train_share,
    n_test / (SELECT nullif(count(*), 0) FROM survey_test) AS test_share,
    category <> 'missing' AND n_train = 0 AS unseen
FROM (
    SELECT source, field, 'missing' AS category, number IS NULL AND label IS NULL AS counts FROM cells
    UNION ALL
    SELECT source, field, 'level:' || label, true FROM cells WHERE label IS NOT NULL
)
GROUP BY field, category
