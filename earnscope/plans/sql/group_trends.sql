SELECT age_band, predictor, count(*) AS n_rows,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    min(x) AS x_min, max(x) AS x_max
FROM (
    SELECT age_band, unnest(['prestg10', 'childs']) AS predictor, unnest([prestg10, childs]) AS x,
        ln(realrinc) AS y
    FROM usable JOIN bands USING (row_id) WHERE age_band IS NOT NULL
)
GROUP BY ALL
