WITH ranks AS (
    SELECT row_id, field,
        rank() OVER (PARTITION BY field ORDER BY x) + (count(*) OVER (PARTITION BY field, x) - 1) / 2
            AS place
    FROM (
        SELECT row_id,
            unnest(['realrinc', 'age', 'prestg10', 'childs', 'female', 'age_sqr',
                'inter_age_prestg', 'inter_age_childs', 'inter_prestg_childs']) AS field,
            unnest([realrinc, age, prestg10, childs, (gender = 'Female')::INT, pow(age, 2),
                age::DOUBLE * prestg10, age::DOUBLE * childs, prestg10::DOUBLE * childs]) AS x
        FROM usable
    )
)
SELECT a.field AS field_a, b.field AS field_b, count(*) AS n_rows,
    nullif(corr(a.place, b.place), 'NaN'::DOUBLE) AS rho
FROM ranks AS a JOIN ranks AS b USING (row_id) GROUP BY ALL
