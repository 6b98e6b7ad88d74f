"""Build the margin mart from source cost records. This job is separate from the daily refresh."""

from pyspark.sql import DataFrame

from vitrine.errors import ModelError, reported_as
from vitrine.models.catalog import Tables
from vitrine.models.margins import COST_SOURCE, monthly_margins, clean_unit_costs
from vitrine.sources.files import read_source
from vitrine.sources.warehouse import Warehouse

COSTS_TABLE = "silver_custos_produtos"
MARGIN_MART = "gold_finance_margem_bruta"


def publish_margins(folder: str, tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the cleaned costs table from ``folder``, then rebuild and return the margin mart.

    Args:
        tables: Source of the sales and the product catalogue.

    Raises:
        SourceError: The folder has no cost records. Nothing has been written.
        ModelError: A table could not be built. Its previous contents are unchanged.
    """
    raw_df = read_source(warehouse.spark, folder, COST_SOURCE)
    with reported_as(ModelError, f"cannot build model {COSTS_TABLE}"):
        costs_df = warehouse.replace_table(
            "silver", COSTS_TABLE, clean_unit_costs(raw_df)
        )
    with reported_as(ModelError, f"cannot build model {MARGIN_MART}"):
        margins_df = monthly_margins(
            tables["silver_vendas"], costs_df, tables.catalogue()
        )
        return warehouse.replace_table("gold_finance", MARGIN_MART, margins_df)
