SELECT 'id_produto' AS column_name, * FROM preco_competidores WHERE id_produto IS NULL
UNION ALL SELECT 'nome_concorrente', * FROM preco_competidores WHERE nome_concorrente IS NULL
UNION ALL SELECT 'preco_concorrente', * FROM preco_competidores WHERE preco_concorrente IS NULL
UNION ALL SELECT 'data_coleta', * FROM preco_competidores WHERE data_coleta IS NULL
