"""Business labels for sales channels, price bands, customer segments and market positions."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import NOT_INFORMED
from vitrine.parameters import DEFAULTS, Parameters


class Channel(StrEnum):
    """Known sales channels, after normalization."""

    ONLINE = "ecommerce"
    STORE = "loja_fisica"


class SaleBand(StrEnum):
    """Published price bands for a sale's unit price."""

    CHEAP = "barato"
    MEDIUM = "medio"
    DEAR = "caro"


class ProductBand(StrEnum):
    """Published price bands for a product's list price."""

    PREMIUM = "PREMIUM"
    MEDIUM = "MEDIO"
    BASIC = "BASICO"
    UNPRICED = NOT_INFORMED


class CatalogueStatus(StrEnum):
    """Published labels for whether a product is in the catalogue or was inferred."""

    CATALOGUED = "CADASTRADO"
    INFERRED = "INFERIDO"


class Segment(StrEnum):
    """Published customer segments, based on revenue."""

    VIP = "VIP"
    TOP_TIER = "TOP_TIER"
    REGULAR = "REGULAR"


class PricePosition(StrEnum):
    """Published labels for our price relative to competitor prices."""

    DEAREST = "MAIS_CARO_QUE_TODOS"
    CHEAPEST = "MAIS_BARATO_QUE_TODOS"
    ABOVE_MEAN = "ACIMA_DA_MEDIA"
    BELOW_MEAN = "ABAIXO_DA_MEDIA"
    AT_MEAN = "NA_MEDIA"
    NO_DATA = "SEM_DADOS"


def sale_band(unit_price: Column, parameters: Parameters = DEFAULTS) -> Column:
    """Return a sale's price band. The middle band includes both thresholds."""
    return (
        F.when(unit_price < parameters.faixa_venda_barato_max, SaleBand.CHEAP)
        .when(unit_price <= parameters.faixa_venda_medio_max, SaleBand.MEDIUM)
        .otherwise(SaleBand.DEAR)
    )


def product_band(list_price: Column, parameters: Parameters = DEFAULTS) -> Column:
    """Return a product's price band. A price equal to a threshold falls in the lower band."""
    return (
        F.when(list_price > parameters.faixa_produto_premium_min, ProductBand.PREMIUM)
        .when(list_price > parameters.faixa_produto_medio_min, ProductBand.MEDIUM)
        .when(list_price.isNotNull(), ProductBand.BASIC)
        .otherwise(ProductBand.UNPRICED)
    )


def customer_segment(revenue: Column, parameters: Parameters = DEFAULTS) -> Column:
    """Return a customer's segment. Revenue equal to a threshold falls in the higher segment."""
    return (
        F.when(revenue >= parameters.segmentacao_vip_threshold, Segment.VIP)
        .when(revenue >= parameters.segmentacao_top_tier_threshold, Segment.TOP_TIER)
        .otherwise(Segment.REGULAR)
    )


def price_position(
    our_price: Column, *, lowest: Column, highest: Column, total: Column, count: Column
) -> Column:
    """Classify our price against ``count`` competitor prices that sum to ``total``.

    Compares totals because rounding the mean could hide a difference of a fraction of a cent.
    """
    total_diff = our_price * count - total
    above = F.when(our_price > highest, PricePosition.DEAREST).otherwise(
        PricePosition.ABOVE_MEAN
    )
    below = F.when(our_price < lowest, PricePosition.CHEAPEST).otherwise(
        PricePosition.BELOW_MEAN
    )
    return (
        F.when(total_diff > 0, above)
        .when(total_diff < 0, below)
        .when(total_diff == 0, PricePosition.AT_MEAN)
        .otherwise(PricePosition.NO_DATA)
    )


def classify_deviation(value: Column, baseline: Column, factor: int) -> Column:
    """Return ``high`` above ``baseline * factor``, ``low`` below ``baseline / factor``, or null."""
    return F.when(value > baseline * factor, "high").when(
        value * factor < baseline, "low"
    )
