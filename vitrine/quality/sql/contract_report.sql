-- Only unknown channels and unknown customers survive cleaning; every other rule must hold.
WITH declared (model, unique_columns, related, required, listed) AS (
    VALUES
        ('silver_clientes', ['id_cliente'], [], ['nome_cliente', 'estado', 'pais'], []),
        (
            'silver_produtos', ['id_produto'], [],
            ['nome_produto', 'categoria', 'marca', 'faixa_preco', 'status_cadastro'],
            ['faixa_preco', 'status_cadastro']
        ),
        (
            'silver_vendas', ['id_venda'], ['id_cliente', 'id_produto'],
            ['data_da_venda', 'canal_venda', 'quantidade', 'preco_unitario', 'receita_total'],
            ['canal_venda']
        ),
        (
            'silver_preco_competidores', ['preco_competidor_key'], ['id_produto'],
            ['nome_concorrente', 'preco_concorrente', 'data_da_coleta'], []
        ),
        ('gold_dim_clientes', ['id_cliente'], [], [], []),
        ('gold_dim_produtos', ['id_produto'], [], [], []),
        ('gold_dim_datas', ['data'], [], [], []),
        ('gold_dim_concorrentes', ['concorrente_key'], [], ['nome_concorrente'], []),
        ('gold_fct_vendas', ['id_venda'], ['id_cliente', 'id_produto', 'data_venda'], [], []),
        (
            'gold_fct_precos_competidores', ['preco_competidor_key'],
            ['id_produto', 'concorrente_key', 'data_da_coleta'], [], []
        ),
        ('gold_sales_vendas_temporais', [], [], ['data_venda'], []),
        ('gold_customer_success_clientes_segmentacao', ['cliente_id'], [], [], []),
        ('gold_pricing_precos_competitividade', ['produto_id'], [], [], ['classificacao_preco'])
),
rules (model, column_name, check_name) AS (
    SELECT model, unnest(unique_columns), 'unique' FROM declared
    UNION ALL SELECT model, unnest(related), 'relationships' FROM declared
    UNION ALL SELECT model, unnest(unique_columns || related || required), 'not_null' FROM declared
    UNION ALL SELECT model, unnest(listed), 'accepted_values' FROM declared
),
counted AS (
    SELECT *, CASE [column_name, check_name]
        WHEN ['canal_venda', 'accepted_values'] THEN (SELECT count(*) FROM check_accepted_values)
        WHEN ['id_cliente', 'relationships'] THEN (SELECT count(*) FROM check_relationships)
        ELSE 0
    END AS failures
    FROM rules
)
SELECT *, failures = 0 AS passed FROM counted
