WITH everyone AS (FROM surveys WHERE source = 'train'),
snapshots AS (
    SELECT 'all' AS snapshot, * FROM everyone
    UNION ALL SELECT 'with_income', * FROM everyone WHERE realrinc IS NOT NULL
    UNION ALL SELECT 'zero_filled', * REPLACE (coalesce(realrinc, 0) AS realrinc) FROM everyone
    WHERE realrinc IS NOT NULL OR wrkstat = 'Housekeeper'
),
flags AS (
    SELECT snapshot, row_id, realrinc,
        army: occrecode = 'Armed Forces', business: occrecode = 'Business/Finance',
        construction: occrecode = 'Construction/Extraction',
        farming: occrecode = 'Farming, Fishing, and Forestry',
        installation: occrecode = 'Installation, Maintenance, and Repair',
        office: occrecode = 'Office and Administrative Support',
        production: occrecode = 'Production', professional: occrecode = 'Professional',
        sales: occrecode = 'Sales', service: occrecode = 'Service',
        transportation: occrecode = 'Transportation',
        white_collar: office OR professional OR business OR sales,
        school: wrkstat = 'School', fulltime: wrkstat = 'Full-Time',
        housekeeper: wrkstat = 'Housekeeper', retired: wrkstat = 'Retired',
        parttime: wrkstat = 'Part-Time',
        unemployed: wrkstat IN ('Unemployed, Laid Off', 'Temporarily Not Working'),
        highschool: educcat = 'High School', bachelor: educcat = 'Bachelor',
        graduate: educcat = 'Graduate', juncollege: educcat = 'Junior College',
        nodeg: educcat = 'Less Than High School',
        married: maritalcat = 'Married', widowed: maritalcat = 'Widowed',
        divorced: maritalcat IN ('Divorced', 'Separated'), unmarried: maritalcat = 'Never Married',
        female: gender = 'Female'
    FROM (SELECT unnest(['all', 'with_income', 'zero_filled']) AS snapshot)
    LEFT JOIN snapshots USING (snapshot)
)
SELECT snapshot, indicator, count(row_id) AS n_rows, count(*) FILTER (is_set) AS n_ones,
    avg(realrinc) FILTER (is_set) AS mean_income
FROM flags UNPIVOT INCLUDE NULLS (
    is_set FOR indicator IN (COLUMNS(* EXCLUDE (snapshot, row_id, realrinc)))
)
GROUP BY ALL
