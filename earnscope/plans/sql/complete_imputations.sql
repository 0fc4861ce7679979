SELECT imp, row_id, realrinc, coalesce(age, g.new_age) AS age, occrecode,
    coalesce(prestg10, g.new_prestige) AS prestg10, coalesce(childs, g.new_childs) AS childs,
    wrkstat, gender, coalesce(educcat, g.new_degree) AS educcat,
    coalesce(maritalcat, g.new_status) AS maritalcat, coalesce(g.n_filled, 0)::INT AS n_filled
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS imp FROM cleaned)
LEFT JOIN (
    SELECT row_id, imp, max(num_value) FILTER (field = 'age') AS new_age,
        max(num_value) FILTER (field = 'prestg10') AS new_prestige,
        max(num_value) FILTER (field = 'childs') AS new_childs,
        max(text_value) FILTER (field = 'educcat') AS new_degree,
        max(text_value) FILTER (field = 'maritalcat') AS new_status,
        list_count([new_age, new_prestige, new_childs]) + list_count([new_degree, new_status])
            AS n_filled
    FROM guesses JOIN train_cells USING (row_id, field)
    WHERE number IS NULL AND label IS NULL GROUP BY row_id, imp
) AS g USING (row_id, imp)
