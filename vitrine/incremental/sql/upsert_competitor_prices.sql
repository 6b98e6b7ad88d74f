SELECT
    merged.*,
    CASE
        WHEN earlier.preco_competidor_key IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM grown_silver_preco_competidores AS merged
LEFT JOIN silver_preco_competidores AS earlier USING (preco_competidor_key)
