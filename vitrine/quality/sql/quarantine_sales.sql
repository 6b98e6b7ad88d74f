SELECT
    *,
    CASE
        WHEN id_venda IS NULL THEN 'id_venda'
        WHEN id_cliente IS NULL THEN 'id_cliente'
        WHEN id_produto IS NULL THEN 'id_produto'
        WHEN data_venda IS NULL THEN 'data_venda'
        WHEN ifnull(quantidade, 0) <= 0 THEN 'quantidade'
        WHEN ifnull(preco_unitario, 0) < 0.005 THEN 'preco_unitario'
    END AS failed_column
FROM vendas
WHERE failed_column IS NOT NULL
