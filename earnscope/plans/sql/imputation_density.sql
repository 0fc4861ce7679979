WITH series AS (
    SELECT field, imp,
        0.9 * least(stddev(x), nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) / 1.34)
            * pow(count(*), -0.2) AS bandwidth
    FROM points GROUP BY ALL HAVING min(x) < max(x)
),
grid AS (
    SELECT field, unnest(range(50))::INT AS point, min(x)::DOUBLE AS low, max(x)::DOUBLE AS high
    FROM points GROUP BY field
)
SELECT field, imp, point, at_x AS x, bandwidth, if(density < 1e-12, 0, density) AS density
FROM (
    SELECT field, imp, point, at_x, bandwidth,
        avg(exp(-pow((at_x - x) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM points JOIN series USING (field, imp)
    JOIN (SELECT *, low + (high - low) * point / 49 AS at_x FROM grid) USING (field)
    GROUP BY field, imp, point, at_x, bandwidth
)
