SELECT a.name || '_x_' || b.name AS product, coalesce(found.n, 0) AS n_rows, n_rows > 0 AS kept,
    kept AND list_has_all(['occrecode', 'educcat', 'prestg10_band'], [a.field, b.field]) AS selected
FROM indicators AS a JOIN indicators AS b ON a.place < b.place
LEFT JOIN (
    SELECT one.name AS earlier, other.name AS later, count(*) AS n
    FROM set_indicators AS one JOIN set_indicators AS other USING (row_id) GROUP BY ALL
) AS found ON earlier = a.name AND later = b.name
