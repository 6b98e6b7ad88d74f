SELECT * EXCLUDE (ano_venda, mes_venda, dia_venda, dia_da_semana) FROM gold_sales_vendas_temporais
