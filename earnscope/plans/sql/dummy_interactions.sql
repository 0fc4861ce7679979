SELECT row_id, coalesce(products, []) AS products
FROM cleaned LEFT JOIN (
    SELECT row_id, list_sort(list(a.name || '_x_' || b.name)) AS products
    FROM set_indicators AS a JOIN set_indicators AS b USING (row_id)
    WHERE a.place < b.place AND 'educcat' NOT IN (a.field, b.field) GROUP BY row_id
) USING (row_id)
