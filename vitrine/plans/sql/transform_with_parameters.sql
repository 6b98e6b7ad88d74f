SELECT model, label, count(*) AS row_count
FROM (
    SELECT
        'silver_vendas',
        if(preco_unitario < 50, 'barato', if(preco_unitario <= 300, 'medio', 'caro'))
    FROM silver_vendas
    UNION ALL
    SELECT
        'silver_produtos',
        ifnull(
            ['BASICO', 'MEDIO', 'PREMIUM'][1 + (preco_atual > 200)::INT + (preco_atual > 800)::INT],
            'NAO_INFORMADO'
        )
    FROM silver_produtos
    UNION ALL
    SELECT
        'gold_customer_success_clientes_segmentacao',
        if(receita_total < 8000, 'REGULAR', if(receita_total < 20000, 'TOP_TIER', 'VIP'))
    FROM gold_customer_success_clientes_segmentacao
) AS labelled (model, label)
GROUP BY ALL
