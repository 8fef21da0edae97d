"""Distribution and trend statistics for any DataFrame, aggregated for plotting."""
