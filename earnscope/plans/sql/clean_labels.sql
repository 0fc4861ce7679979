SELECT *, count(*) OVER (PARTITION BY field, clean_name) AS n_spellings
FROM (
    SELECT field, label,
        field || '_' || lower(trim(regexp_replace(label, '[^a-zA-Z0-9]+', '_', 'g'), '_'))
            AS clean_name,
        count(*) AS n_rows
    FROM train_cells WHERE label IS NOT NULL GROUP BY field, label
)
