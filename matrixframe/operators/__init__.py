"""Operators on keyed matrices and graphs: cells, products, tiles, statistics, graphs."""
