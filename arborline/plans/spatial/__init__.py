"""Spatial matching of trees to street segments, maintenance zones and other trees."""
