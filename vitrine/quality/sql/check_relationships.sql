SELECT id_venda, id_cliente FROM silver_vendas ANTI JOIN silver_clientes USING (id_cliente)
