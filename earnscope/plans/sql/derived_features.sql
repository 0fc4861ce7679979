SELECT row_id,
    (occrecode IN ('Office and Administrative Support', 'Professional', 'Business/Finance',
        'Sales'))::INT AS white_collar,
    (gender = 'Female')::INT AS female, pow(age, 2) AS age_sqr,
    CASE WHEN realrinc > 0 THEN ln(realrinc) END AS log_realrinc,
    (list_count([age, prestg10, childs])
        + list_count([occrecode, wrkstat, gender, educcat, maritalcat]) < 8)::INT AS row_w_na,
    age::DOUBLE * prestg10 AS inter_age_prestg, age::DOUBLE * childs AS inter_age_childs,
    prestg10::DOUBLE * childs AS inter_prestg_childs
FROM cleaned
