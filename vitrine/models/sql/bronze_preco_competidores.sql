SELECT * FROM preco_competidores
