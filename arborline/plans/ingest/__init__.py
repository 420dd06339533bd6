"""Ingestion and mirroring of landed files: CSV exports and shapefile layers."""
