"""Spatial analysis of stations: relocations, county lookup by location, nearest neighbours and maps."""
