"""Statistical models of wind, prices and costs."""
