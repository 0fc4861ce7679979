SELECT occ10, sum(women)::BIGINT AS n_women, sum(rest)::BIGINT AS n_others,
    sum(women_sum) / sum(women) - sum(rest_sum) / sum(rest) AS raw_gap,
    sum(weight * gap) / sum(weight) AS adjusted_gap
FROM (
    SELECT occ10,
        count(*) FILTER (gender = 'Female') AS women, count(*) FILTER (gender <> 'Female') AS rest,
        sum(ln(realrinc)) FILTER (gender = 'Female') AS women_sum,
        sum(ln(realrinc)) FILTER (gender <> 'Female') AS rest_sum,
        women_sum / women - rest_sum / rest AS gap, women * rest / (women + rest) AS weight
    FROM cleaned WHERE realrinc > 0 AND gender || educcat || wrkstat IS NOT NULL
    GROUP BY occ10, educcat, wrkstat
)
GROUP BY occ10
