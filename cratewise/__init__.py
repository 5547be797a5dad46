"""Retail sales analytics on Spark: cleaning, a Data Vault, marts, forecasts and supplier segments."""

from cratewise.settings import Audit, Settings

__all__ = ["Audit", "Settings"]
__version__ = "0.1.0"
