"""Models fitted to event data: probabilities, baselines, forecasts, clusters and limits."""
