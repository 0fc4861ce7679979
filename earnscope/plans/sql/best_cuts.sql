WITH answers AS (
    FROM train_cells SEMI JOIN usable USING (row_id) WHERE field NOT IN ('year', 'occ10')
),
-- A number is one outcome, and a label is an indicator for each of its labels.
outcomes AS (
    SELECT row_id, field AS target, level, coalesce(number, (label = level)::INT) AS y
    FROM answers JOIN (SELECT DISTINCT field, label AS level FROM answers) USING (field)
),
sides AS (
    SELECT DISTINCT ON (field, target, level, number) field AS feature, target, number AS cut,
        count(*) OVER low AS n_low, count(*) OVER whole - n_low AS n_high,
        avg(y) OVER low - avg(y) OVER whole AS shift,
        var_pop(y) OVER whole AS variance
    FROM answers JOIN outcomes USING (row_id) WHERE NOT is_label AND field <> target
    WINDOW whole AS (PARTITION BY field, target, level),
        low AS (PARTITION BY field, target, level ORDER BY number)
),
best AS (
    FROM (
        SELECT feature, target, cut, n_low, n_high,
            sum(shift * shift * n_low / n_high) / sum(variance) AS gain
        FROM sides WHERE n_high > 0 GROUP BY ALL HAVING sum(variance) > 0
    )
    QUALIFY row_number() OVER (PARTITION BY feature, target ORDER BY -round(gain, 12), cut) = 1
)
FROM (SELECT DISTINCT feature, target FROM sides) LEFT JOIN best USING (feature, target)
