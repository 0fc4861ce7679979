SELECT field, imp, observed_min, observed_max, count(x) AS n_fills, min(x) AS fill_min,
    max(x) AS fill_max, count(*) FILTER (x < observed_min) AS n_below,
    count(*) FILTER (x > observed_max) AS n_above
FROM (
    SELECT field, unnest([1, 2, 3, 4, 5, 6]) AS imp
    FROM (SELECT unnest(['age', 'prestg10', 'childs']) AS field)
)
LEFT JOIN (
    SELECT field, min(x) AS observed_min, max(x) AS observed_max FROM points WHERE imp = 0 GROUP BY ALL
) USING (field)
LEFT JOIN points USING (field, imp)
GROUP BY ALL
