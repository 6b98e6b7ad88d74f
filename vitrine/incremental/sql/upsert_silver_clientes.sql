SELECT
    merged.*,
    CASE
        WHEN earlier.id_cliente IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM grown_silver_clientes AS merged
LEFT JOIN silver_clientes AS earlier USING (id_cliente)
