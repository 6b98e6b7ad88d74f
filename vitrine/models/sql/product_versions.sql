SELECT
    id_produto::VARCHAR AS id_produto,
    if(trim(nome_produto, ' ') <> '', trim(nome_produto, ' '), 'NAO_INFORMADO') AS nome_produto,
    if(trim(categoria, ' ') <> '', upper(trim(categoria, ' ')), 'NAO_INFORMADO') AS categoria,
    if(trim(marca, ' ') <> '', upper(trim(marca, ' ')), 'NAO_INFORMADO') AS marca,
    round(preco_atual, 2)::DECIMAL(10, 2) AS preco_atual,
    data_criacao
FROM produtos
WHERE id_produto IS NOT NULL
