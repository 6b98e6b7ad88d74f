"""Business parameters used to build the models."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from vitrine.functions.dates import MONTH_NAMES


@dataclass(frozen=True)
class Parameters:
    """Price band thresholds, customer segment thresholds and other build settings.

    Attributes:
        segmentacao_vip_threshold: Minimum revenue for a ``VIP`` customer.
        segmentacao_top_tier_threshold: Minimum revenue for a ``TOP_TIER`` customer.
        faixa_venda_barato_max: Unit price below which a sale is ``barato``.
        faixa_venda_medio_max: Unit price up to which a sale is ``medio``.
        faixa_produto_premium_min: List price above which a product is ``PREMIUM``.
        faixa_produto_medio_min: List price above which a product is ``MEDIO``.
        data_referencia_cs: Last sale date included in the customer mart; no cutoff if unset.
        month_names: The twelve month names used in the calendar dimension.
    """

    segmentacao_vip_threshold: Decimal = Decimal(10000)
    segmentacao_top_tier_threshold: Decimal = Decimal(5000)
    faixa_venda_barato_max: Decimal = Decimal(100)
    faixa_venda_medio_max: Decimal = Decimal(500)
    faixa_produto_premium_min: Decimal = Decimal(1000)
    faixa_produto_medio_min: Decimal = Decimal(500)
    data_referencia_cs: date | None = None
    month_names: tuple[str, ...] = MONTH_NAMES


DEFAULTS = Parameters()
