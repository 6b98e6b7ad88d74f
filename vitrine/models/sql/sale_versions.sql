WITH typed AS (
    SELECT * REPLACE (
        id_venda::VARCHAR AS id_venda,
        id_cliente::VARCHAR AS id_cliente,
        id_produto::VARCHAR AS id_produto,
        if(
            trim(canal_venda, ' ') <> '',
            trim(canal_venda, ' ').lower().replace(' ', '_'),
            'NAO_INFORMADO'
        ) AS canal_venda,
        round(preco_unitario, 2)::DECIMAL(10, 2) AS preco_unitario
    )
    FROM vendas
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND least(quantidade, preco_unitario) > 0
