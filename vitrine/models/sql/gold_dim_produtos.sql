SELECT * EXCLUDE (data_criacao), data_criacao FROM silver_produtos
