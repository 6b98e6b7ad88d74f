SELECT * FROM produtos
