"""Daily refresh job that loads the source files and rebuilds the marts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money
from vitrine.models.catalog import MODELS, Tables
from vitrine.operators.frames import union_all
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.plans.load import load_raw
from vitrine.plans.transform import transform
from vitrine.sources.files import SOURCES, Delivery
from vitrine.sources.warehouse import RAW, Warehouse


def refresh(
    folder: Delivery,
    warehouse: Warehouse,
    parameters: Parameters = DEFAULTS,
    quarantine: bool = False,
) -> Tables:
    """Load the raw tables, then rebuild every model. A failed load leaves all models unchanged.

    Each table keeps its data until its replacement is complete, so an interrupted run can be
    recovered by rerunning it. Set a ``run_id`` on the warehouse to reuse that run's completed work.
    Data quality checks run as a separate job and never block publishing.
    """
    load_raw(folder, warehouse)
    return transform(warehouse, parameters, quarantine=quarantine)


def refresh_summary(
    tables: Tables, names: Iterable[str] = (*SOURCES, *MODELS)
) -> DataFrame:
    """Return the layer, row count and total revenue (if applicable) of each raw table and model."""
    layers = dict.fromkeys(SOURCES, RAW) | {
        name: model.layer for name, model in MODELS.items()
    }

    def summarise_table(name: str, layer: str) -> DataFrame:
        df = tables[name]
        has_revenue = layer != RAW and "receita_total" in df.columns
        revenue = (
            money.total_revenue()
            if has_revenue
            else F.lit(None).cast(money.TOTAL_REVENUE)
        )
        return df.agg(
            F.lit(name).alias("model"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            revenue.alias("receita_total"),
        )

    return union_all(summarise_table(name, layers[name]) for name in names)
