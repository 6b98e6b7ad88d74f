WITH versions AS (
    SELECT
        try_cast(id_venda AS BIGINT)::VARCHAR AS id_venda,
        data_venda,
        try_cast(id_cliente AS BIGINT)::VARCHAR AS id_cliente,
        try_cast(id_produto AS BIGINT)::VARCHAR AS id_produto,
        if(
            trim(canal_venda, ' ') <> '',
            trim(canal_venda, ' ').lower().replace(' ', '_'),
            'NAO_INFORMADO'
        ) AS canal_venda,
        try_cast(if(quantidade % 2 = 0.5, floor(quantidade), round(quantidade)) AS INT)
            AS quantidade,
        try_cast(preco_unitario::VARCHAR AS DECIMAL(10, 2)) AS preco_unitario
    FROM vendas_float
    WHERE abs(COLUMNS('^id_')) < 1e15 AND COLUMNS('^id_') = floor(COLUMNS('^id_'))
)
SELECT DISTINCT ON (id_venda)
    *, (preco_unitario::DECIMAL(21, 2) * quantidade)::DECIMAL(21, 2) AS receita_total
FROM versions
WHERE COLUMNS(*) IS NOT NULL AND least(quantidade, preco_unitario) > 0
ORDER BY id_venda, data_venda DESC, id_cliente, id_produto, canal_venda, quantidade, preco_unitario
