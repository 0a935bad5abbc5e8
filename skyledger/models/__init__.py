"""Models fitted to flight data: risk scoring, regression, clustering and forecasting."""
