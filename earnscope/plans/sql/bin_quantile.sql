WITH sorted AS (
    SELECT field, list(number ORDER BY number) AS v, if(field = 'childs', 3, 4) AS k,
        count(*) - 1 AS steps
    FROM cleaned_cells WHERE field IN ('age', 'prestg10', 'childs') AND number IS NOT NULL
    GROUP BY field
),
edges AS MATERIALIZED (
    SELECT field, list_distinct(list_transform(range(k + 1), lambda i: v[i * steps // k + 1]
        + (i * steps % k) / k * coalesce(v[i * steps // k + 2] - v[i * steps // k + 1], 0))) AS cuts
    FROM sorted
)
SELECT row_id, max(bin) FILTER (field = 'age') AS age_bin,
    max(bin) FILTER (field = 'prestg10') AS prestg10_bin,
    max(bin) FILTER (field = 'childs') AS childs_bin
FROM (
    SELECT row_id, field, CASE WHEN number IS NOT NULL
        THEN greatest(len(list_filter(cuts, lambda edge: edge < number)), 1)::INT END AS bin
    FROM cleaned_cells LEFT JOIN edges USING (field)
)
GROUP BY row_id
