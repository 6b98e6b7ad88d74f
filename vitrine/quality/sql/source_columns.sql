SELECT
    table_name,
    unnest(names) AS column_name,
    generate_subscripts(names, 1)::INT AS column_position
FROM (
    VALUES
        ('vendas', [
            'id_venda', 'data_venda', 'id_cliente', 'id_produto',
            'canal_venda', 'quantidade', 'preco_unitario'
        ]),
        ('clientes', ['id_cliente', 'nome_cliente', 'estado', 'pais', 'data_cadastro']),
        ('produtos', [
            'id_produto', 'nome_produto', 'categoria', 'marca', 'preco_atual', 'data_criacao'
        ]),
        ('preco_competidores', [
            'id_produto', 'nome_concorrente', 'preco_concorrente', 'data_coleta'
        ])
) AS sources (table_name, names)
