WITH every_id AS (
    SELECT id_produto::VARCHAR AS id_produto FROM produtos
    UNION SELECT id_produto::VARCHAR FROM vendas
    UNION SELECT id_produto::VARCHAR FROM preco_competidores
    EXCEPT SELECT NULL
),
newest AS (
    SELECT DISTINCT ON (id_produto) *
    FROM product_versions
    ORDER BY id_produto, data_criacao DESC NULLS LAST, nome_produto, categoria, marca, preco_atual
)
SELECT
    id_produto,
    ifnull(nome_produto, 'Produto sem cadastro ' || id_produto) AS nome_produto,
    ifnull(categoria, 'NAO_INFORMADO') AS categoria,
    ifnull(marca, 'NAO_INFORMADO') AS marca,
    preco_atual,
    data_criacao,
    ifnull(
        ['BASICO', 'MEDIO', 'PREMIUM'][1 + (preco_atual > 500)::INT + (preco_atual > 1000)::INT],
        'NAO_INFORMADO'
    ) AS faixa_preco,
    if(newest.id_produto IS NULL, 'INFERIDO', 'CADASTRADO') AS status_cadastro
FROM every_id
LEFT JOIN newest USING (id_produto)
