SELECT
    id_cliente::VARCHAR AS id_cliente,
    if(trim(nome_cliente, ' ') <> '', trim(nome_cliente, ' '), 'NAO_INFORMADO') AS nome_cliente,
    if(trim(estado, ' ') <> '', upper(trim(estado, ' ')), 'NAO_INFORMADO') AS estado,
    if(
        trim(pais, ' ') <> '',
        regexp_extract_all(trim(pais, ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')
            .list_transform(lambda word: upper(word[1]) || lower(word[2:]))
            .array_to_string(''),
        'NAO_INFORMADO'
    ) AS pais,
    data_cadastro
FROM clientes
WHERE id_cliente IS NOT NULL
