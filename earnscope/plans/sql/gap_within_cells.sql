SELECT coalesce(sum(women + rest), 0)::BIGINT AS n_rows, count(gap) AS n_cells,
    sum(women_sum) / sum(women) - sum(rest_sum) / sum(rest) AS raw_gap,
    sum(weight * gap) / sum(weight) AS adjusted_gap, exp(adjusted_gap) - 1 AS relative_gap
FROM (
    SELECT
        count(*) FILTER (gender = 'Female') AS women, count(*) FILTER (gender <> 'Female') AS rest,
        sum(ln(realrinc)) FILTER (gender = 'Female') AS women_sum,
        sum(ln(realrinc)) FILTER (gender <> 'Female') AS rest_sum,
        women_sum / women - rest_sum / rest AS gap, women * rest / (women + rest) AS weight
    FROM cleaned WHERE realrinc > 0 AND gender || occrecode || educcat || wrkstat IS NOT NULL
    GROUP BY occrecode, educcat, wrkstat
)
