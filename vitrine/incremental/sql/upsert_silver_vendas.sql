SELECT
    id_venda, merged.data_venda, merged.id_cliente, merged.id_produto, merged.canal_venda,
    merged.quantidade, merged.preco_unitario, merged.receita_total,
    CASE
        WHEN earlier.id_venda IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM grown_silver_vendas AS merged
LEFT JOIN silver_vendas AS earlier USING (id_venda)
