"""Tiles, shards and indexes that let a map load one area at a time."""
