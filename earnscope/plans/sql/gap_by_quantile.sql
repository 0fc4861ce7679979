SELECT *, CASE WHEN income_men > 0 THEN income_women / income_men END AS ratio
FROM (
    SELECT unnest(range(101))::INT AS pct,
        unnest(quantile_cont(realrinc, [i / 100 FOR i IN range(101)])) AS income_all,
        unnest(quantile_cont(realrinc, [i / 100 FOR i IN range(101)]) FILTER (gender = 'Female'))
            AS income_women,
        unnest(quantile_cont(realrinc, [i / 100 FOR i IN range(101)]) FILTER (gender = 'Male'))
            AS income_men
    FROM cleaned
)
