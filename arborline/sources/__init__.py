"""Readers for Parquet and CSV tables, landed files, GeoJSON, shapefiles and the media service."""
