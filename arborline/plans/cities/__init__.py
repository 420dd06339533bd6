"""Jobs for the neighbouring cities' inventories and the regional dataset that combines them with our own."""
