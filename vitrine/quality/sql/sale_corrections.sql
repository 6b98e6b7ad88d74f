WITH earliest AS (
    SELECT DISTINCT ON (id_venda) *
    FROM sale_versions
    ORDER BY id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario
)
SELECT
    id_venda,
    earliest.data_venda AS first_time,
    kept.data_venda AS kept_time,
    concat_ws(
        ',',
        'data_venda',
        if(earliest.id_cliente <> kept.id_cliente, 'id_cliente', NULL),
        if(earliest.id_produto <> kept.id_produto, 'id_produto', NULL),
        if(earliest.canal_venda <> kept.canal_venda, 'canal_venda', NULL),
        if(earliest.quantidade <> kept.quantidade, 'quantidade', NULL),
        if(earliest.preco_unitario <> kept.preco_unitario, 'preco_unitario', NULL)
    ) AS changed_columns,
    (receita_total - earliest.preco_unitario::DECIMAL(21, 2) * earliest.quantidade)::DECIMAL(21, 2)
        AS revenue_change
FROM earliest
JOIN silver_vendas AS kept USING (id_venda)
WHERE first_time < kept_time
