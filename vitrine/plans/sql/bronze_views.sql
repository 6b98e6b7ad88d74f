SELECT
    'bronze_' || table_name AS model, column_name, column_position, row_count,
    row_count - null_count AS non_null_count
FROM raw_column_profile
JOIN source_columns USING (table_name, column_name)
