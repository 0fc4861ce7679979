SELECT * EXCLUDE (source) REPLACE (
    nullif(nullif(occrecode, ''), 'NA') AS occrecode,
    nullif(nullif(wrkstat, ''), 'NA') AS wrkstat,
    nullif(nullif(gender, ''), 'NA') AS gender,
    nullif(nullif(educcat, ''), 'NA') AS educcat,
    nullif(nullif(maritalcat, ''), 'NA') AS maritalcat
)
FROM surveys WHERE source = 'train'
