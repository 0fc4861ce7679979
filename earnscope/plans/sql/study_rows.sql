-- Row sets that the other statements build on; this clause is put in front of each of them.
WITH
paid AS (FROM survey_train WHERE isfinite(realrinc)),
cleaned AS (FROM paid WHERE occ10 <> 9997),
usable AS (FROM cleaned WHERE realrinc > 0 AND COLUMNS(* EXCLUDE (year)) IS NOT NULL),
surveys AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(realrinc) THEN realrinc END AS realrinc)
    FROM (SELECT 'train' AS source, * FROM survey_train UNION ALL SELECT 'test', * FROM survey_test)
),
-- One row per answer of every interview; either its number or its label can be set.
cells AS (
    SELECT source, row_id,
        unnest(['year', 'realrinc', 'age', 'occ10', 'prestg10', 'childs']) AS field,
        unnest([year, realrinc, age, occ10, prestg10, childs]) AS number,
        NULL::VARCHAR AS label, false AS is_label
    FROM surveys
    UNION ALL
    SELECT source, row_id, unnest(['occrecode', 'wrkstat', 'gender', 'educcat', 'maritalcat']),
        NULL, unnest([occrecode, wrkstat, gender, educcat, maritalcat]), true
    FROM surveys
),
train_cells AS (FROM cells WHERE source = 'train'),
cleaned_cells AS (SELECT train_cells.*, realrinc FROM train_cells JOIN cleaned USING (row_id)),
-- The sound delivered lines, as lists of their twelve unquoted values.
records AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
    ) AS v
    FROM survey_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){12}')
        AND regexp_full_match(v[1], ' *[+-]?[0-9]+ *') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
),
guesses AS (SELECT DISTINCT * FROM fill_draws),
mean_guesses AS (
    SELECT row_id, field, count(num_value) AS n_draws, round_even(avg(num_value), 0)::INT AS pooled
    FROM guesses WHERE field IN ('age', 'prestg10', 'childs') GROUP BY ALL
),
voted_guesses AS (
    SELECT row_id, field, sum(votes)::BIGINT AS n_draws,
        first(text_value ORDER BY votes DESC, text_value) AS pooled, max(votes) AS n_votes
    FROM (
        SELECT row_id, field, text_value, count(text_value) AS votes
        FROM guesses WHERE field IN ('educcat', 'maritalcat') GROUP BY ALL
    )
    GROUP BY ALL
),
-- Observed numbers as imp 0, and the guesses for the missing ones.
points AS (
    SELECT field, 0 AS imp, number::INT AS x, realrinc FROM cleaned_cells
    WHERE field IN ('age', 'prestg10', 'childs') AND number IS NOT NULL
    UNION ALL
    SELECT field, imp, num_value, realrinc FROM cleaned_cells JOIN guesses USING (row_id, field)
    WHERE field IN ('age', 'prestg10', 'childs') AND number IS NULL
        AND num_value IS NOT NULL AND imp BETWEEN 1 AND 6
),
bands AS (
    SELECT row_id,
        CASE WHEN age > 50 THEN 'agegreater51' WHEN age > 30 THEN 'age31until50'
            WHEN age >= 18 THEN 'age18until30' END AS age_band,
        CASE WHEN childs > 5 THEN 'childsgreater6' WHEN childs > 2 THEN 'childs3until5'
            WHEN childs >= 0 THEN 'childs0until2' END AS childs_band,
        CASE WHEN prestg10 > 50 THEN 'prestggreater51' WHEN prestg10 > 30 THEN 'prestg31until50'
            WHEN prestg10 >= 16 THEN 'prestg16until30' END AS prestg10_band
    FROM survey_train
),
-- The indicators that enter products, baselines left out, with the place of their variable.
indicators AS (
    SELECT *, CASE WHEN place > 4 THEN lower(label)
        ELSE field || '_' || regexp_replace(lower(label), '[^a-z]+', '_', 'g') END AS name
    FROM (SELECT place, field, unnest(labels) AS label FROM (VALUES
        (1, 'occrecode', ['Business/Finance', 'Construction/Extraction',
            'Farming, Fishing, and Forestry', 'Installation, Maintenance, and Repair',
            'Office and Administrative Support', 'Production', 'Professional', 'Sales', 'Service',
            'Transportation']),
        (2, 'wrkstat', ['Full-Time', 'Housekeeper', 'Part-Time', 'Retired', 'School',
            'Temporarily Not Working', 'Unemployed, Laid Off']),
        (3, 'educcat', ['Bachelor', 'Graduate', 'High School', 'Less Than High School']),
        (4, 'maritalcat', ['Divorced', 'Married', 'Never Married', 'Widowed']),
        (5, 'age_band', ['age18until30', 'age31until50']),
        (6, 'childs_band', ['childs0until2', 'childs3until5']),
        (7, 'prestg10_band', ['prestg31until50', 'prestggreater51']),
        (8, 'gender', ['Female'])
    ) AS listed(place, field, labels))
),
set_indicators AS (
    SELECT row_id, place, field, name
    FROM (
        SELECT row_id, field, label FROM train_cells
        UNION ALL
        FROM bands UNPIVOT (label FOR field IN (age_band, childs_band, prestg10_band))
    ) JOIN indicators USING (field, label) SEMI JOIN cleaned USING (row_id)
),
latest_messages AS (
    FROM survey_feed
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY edited_at DESC NULLS LAST, message_id DESC
    ) = 1
)
