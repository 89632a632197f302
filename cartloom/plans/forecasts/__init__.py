"""Daily demand: targets, features, baselines and forecasts."""
