WITH paired AS (
    SELECT
        model, row_key, column_name,
        CASE
            WHEN earlier.row_key IS NULL THEN 'added'
            WHEN later.row_key IS NULL THEN 'removed'
            WHEN earlier.value IS DISTINCT FROM later.value THEN 'changed'
        END AS change
    FROM mart_cells AS earlier
    FULL JOIN grown_mart_cells AS later USING (model, row_key, column_name)
)
SELECT
    model, change,
    if(change = 'changed', column_name, NULL) AS column_name,
    count(DISTINCT row_key) AS row_count
FROM paired
WHERE change IS NOT NULL
GROUP BY ALL
