"""Weather metrics at station, area and network level."""
