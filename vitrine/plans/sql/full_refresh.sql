SELECT model, split_part(schema_name, '_', 1) AS layer, row_count, receita_total FROM table_sizes
