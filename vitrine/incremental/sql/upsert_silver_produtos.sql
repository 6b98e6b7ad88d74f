SELECT
    merged.*,
    CASE
        WHEN earlier.id_produto IS NULL THEN 'inserted'
        WHEN earlier.status_cadastro = 'INFERIDO' AND merged.status_cadastro = 'CADASTRADO'
            THEN 'resolved'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM grown_silver_produtos AS merged
LEFT JOIN silver_produtos AS earlier USING (id_produto)
