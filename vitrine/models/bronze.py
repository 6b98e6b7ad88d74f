"""Bronze layer: the expected columns of each raw table, with values unchanged."""

from pyspark.sql import DataFrame

from vitrine.functions.casts import (
    Cast,
    to_integer,
    to_key,
    to_money,
    to_text,
    to_wall_clock,
)

# Each source's columns in output order, mapped to the cast applied in the silver layer.
COLUMNS: dict[str, dict[str, Cast]] = {
    "vendas": {
        "id_venda": to_key,
        "data_venda": to_wall_clock,
        "id_cliente": to_key,
        "id_produto": to_key,
        "canal_venda": to_text,
        "quantidade": to_integer,
        "preco_unitario": to_money,
    },
    "clientes": {
        "id_cliente": to_key,
        "nome_cliente": to_text,
        "estado": to_text,
        "pais": to_text,
        "data_cadastro": to_wall_clock,
    },
    "produtos": {
        "id_produto": to_key,
        "nome_produto": to_text,
        "categoria": to_text,
        "marca": to_text,
        "preco_atual": to_money,
        "data_criacao": to_wall_clock,
    },
    "preco_competidores": {
        "id_produto": to_key,
        "nome_concorrente": to_text,
        "preco_concorrente": to_money,
        "data_coleta": to_wall_clock,
    },
}

# The key columns of each source.
ID_COLUMNS = {
    source: [name for name, cast in columns.items() if cast is to_key]
    for source, columns in COLUMNS.items()
}

# Each source's single timestamp column, used to order the versions of a record.
TIME_COLUMNS = {
    source: name
    for source, columns in COLUMNS.items()
    for name, cast in columns.items()
    if cast is to_wall_clock
}


def select_expected_columns(raw_df: DataFrame, source: str) -> DataFrame:
    """Select a raw table's expected columns, dropping extras and failing if any are missing."""
    return raw_df.select(*COLUMNS[source])
