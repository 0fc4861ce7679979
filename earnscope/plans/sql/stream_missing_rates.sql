SELECT edit_date, field, count(*) AS n_messages, count(*) FILTER (is_missing) AS n_missing,
    n_missing / n_messages AS missing_share
FROM (
    SELECT make_timestamp(epoch_us(coalesce(edited_at, received_at)))::DATE AS edit_date,
        unnest(['year', 'realrinc', 'age', 'occ10', 'occrecode', 'prestg10', 'childs', 'wrkstat',
            'gender', 'educcat', 'maritalcat']) AS field,
        unnest([year IS NULL, coalesce(isnan(realrinc), true), age IS NULL, occ10 IS NULL,
            occrecode IS NULL, prestg10 IS NULL, childs IS NULL, wrkstat IS NULL, gender IS NULL,
            educcat IS NULL, maritalcat IS NULL]) AS is_missing
    FROM (SELECT DISTINCT ON (message_id) * FROM survey_feed)
)
GROUP BY edit_date, field
