SELECT model, schema_name, if(schema_name = 'bronze', 'view', 'table') AS materialization, row_count
FROM table_sizes
WHERE schema_name <> 'raw'
