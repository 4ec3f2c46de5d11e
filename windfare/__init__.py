"""Daily sailing costs from wind, oil price and exchange rate feeds, built on Spark."""

from windfare.costing import Costing

__all__ = ["Costing"]
