"""A daily market-data warehouse for exchange-traded funds, built on PySpark."""

from fundlake.session import build_session
from fundlake.sources.landing import Landing
from fundlake.warehouse import Warehouse

__all__ = ["Landing", "Warehouse", "build_session"]
