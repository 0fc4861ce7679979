SELECT source, step::INT AS step,
    ['raw', 'has_income', 'occupation_coded', 'complete'][step] AS step_name,
    n[step] AS n_rows, coalesce(n[step - 1] - n[step], 0) AS n_dropped
FROM (
    SELECT source, unnest(range(1, 5)) AS step, [
        count(row_id),
        count(*) FILTER (isfinite(realrinc)),
        count(*) FILTER (isfinite(realrinc) AND occ10 <> 9997),
        count(year::VARCHAR || age || occrecode || prestg10 || childs || wrkstat || gender
            || educcat || maritalcat) FILTER (isfinite(realrinc) AND occ10 <> 9997)
    ] AS n
    FROM (SELECT unnest(['train', 'test']) AS source) LEFT JOIN surveys USING (source)
    GROUP BY source
)
