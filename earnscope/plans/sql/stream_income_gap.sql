SELECT occrecode, sum(women)::BIGINT AS n_women, sum(rest)::BIGINT AS n_others,
    sum(weight * gap) / sum(weight) AS adjusted_gap
FROM (
    SELECT occrecode,
        count(*) FILTER (gender = 'Female') AS women, count(*) FILTER (gender <> 'Female') AS rest,
        sum(ln(realrinc)) FILTER (gender = 'Female') AS women_sum,
        sum(ln(realrinc)) FILTER (gender <> 'Female') AS rest_sum,
        women_sum / women - rest_sum / rest AS gap, women * rest / (women + rest) AS weight
    FROM latest_messages
    WHERE isfinite(realrinc) AND realrinc > 0 AND occ10 <> 9997
        AND gender || occrecode || educcat || wrkstat IS NOT NULL
    GROUP BY occrecode, educcat, wrkstat
)
GROUP BY occrecode
