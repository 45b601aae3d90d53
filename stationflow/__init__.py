"""Turn weather-station feeds into analysis-ready tables with Spark."""
