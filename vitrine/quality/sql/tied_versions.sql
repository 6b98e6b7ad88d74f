WITH versions (table_name, record_key, latest_time, content) AS (
    SELECT 'vendas', id_venda, data_venda, to_json(v) FROM sale_versions AS v
    UNION SELECT 'clientes', id_cliente, data_cadastro, to_json(v) FROM customer_versions AS v
    UNION SELECT 'produtos', id_produto, data_criacao, to_json(v) FROM product_versions AS v
    UNION SELECT
        'preco_competidores', concat_ws('|', id_produto, lower(nome_concorrente), data_da_coleta),
        data_coleta, to_json(v)
    FROM price_versions AS v
),
latest AS (
    SELECT * FROM versions
    QUALIFY rank() OVER (PARTITION BY table_name, record_key ORDER BY latest_time DESC) = 1
)
SELECT table_name, record_key, latest_time, count(*) AS variants
FROM latest
GROUP BY ALL
HAVING variants > 1
