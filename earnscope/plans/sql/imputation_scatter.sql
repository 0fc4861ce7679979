SELECT field, imp, x, floor(realrinc / 10000) * 10000 AS income_from, count(*) AS n_points
FROM points GROUP BY ALL
