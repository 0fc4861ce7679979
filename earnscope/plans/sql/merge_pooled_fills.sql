SELECT * EXCLUDE (n_before), (n_before < 8)::INT AS row_w_na,
    (list_count([age, prestg10, childs])
        + list_count([occrecode, wrkstat, gender, educcat, maritalcat]) - n_before)::INT AS n_filled
FROM (
    SELECT c.row_id, realrinc, coalesce(c.age, a.pooled) AS age, occrecode,
        coalesce(c.prestg10, p.pooled) AS prestg10, coalesce(c.childs, k.pooled) AS childs,
        wrkstat, gender, coalesce(c.educcat, e.pooled) AS educcat,
        coalesce(c.maritalcat, m.pooled) AS maritalcat,
        list_count([c.age, c.prestg10, c.childs])
            + list_count([occrecode, wrkstat, gender, c.educcat, c.maritalcat]) AS n_before
    FROM cleaned AS c
    LEFT JOIN mean_guesses AS a ON a.row_id = c.row_id AND a.field = 'age'
    LEFT JOIN mean_guesses AS p ON p.row_id = c.row_id AND p.field = 'prestg10'
    LEFT JOIN mean_guesses AS k ON k.row_id = c.row_id AND k.field = 'childs'
    LEFT JOIN voted_guesses AS e ON e.row_id = c.row_id AND e.field = 'educcat'
    LEFT JOIN voted_guesses AS m ON m.row_id = c.row_id AND m.field = 'maritalcat'
)
