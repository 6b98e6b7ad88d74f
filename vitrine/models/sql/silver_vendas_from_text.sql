WITH trimmed AS (SELECT trim(COLUMNS(*), ' ') FROM vendas_texto),
versions AS (
    SELECT
        nullif(id_venda, '') AS id_venda,
        try_cast(data_venda AS TIMESTAMP) AS data_venda,
        nullif(id_cliente, '') AS id_cliente,
        nullif(id_produto, '') AS id_produto,
        if(canal_venda <> '', lower(canal_venda).replace(' ', '_'), 'NAO_INFORMADO') AS canal_venda,
        try_cast(quantidade AS INT) AS quantidade,
        try_cast(preco_unitario AS DECIMAL(10, 2)) AS preco_unitario
    FROM trimmed
    WHERE data_venda SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?'
        AND data_venda NOT LIKE '0000%'
        AND quantidade SIMILAR TO '[+-]?\d+'
        AND preco_unitario SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
)
SELECT DISTINCT ON (id_venda)
    *, (preco_unitario::DECIMAL(21, 2) * quantidade)::DECIMAL(21, 2) AS receita_total
FROM versions
WHERE COLUMNS(*) IS NOT NULL AND least(quantidade, preco_unitario) > 0
ORDER BY id_venda, data_venda DESC, id_cliente, id_produto, canal_venda, quantidade, preco_unitario
