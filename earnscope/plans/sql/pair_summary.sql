WITH binned AS (
    SELECT row_id, field,
        list_position(['year', 'realrinc', 'age', 'occ10', 'prestg10', 'childs'], field) AS place,
        least(coalesce(floor(20 * (number - min(number) OVER whole)
            / nullif(max(number) OVER whole - min(number) OVER whole, 0)), 0), 19)::INT AS bin
    FROM (FROM train_cells WHERE isfinite(number) QUALIFY count(*) OVER (PARTITION BY row_id) = 6)
    WINDOW whole AS (PARTITION BY field)
)
SELECT a.field AS field_a, b.field AS field_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
FROM binned AS a JOIN binned AS b USING (row_id) WHERE a.place <= b.place GROUP BY ALL
