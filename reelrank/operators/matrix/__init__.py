"""Tiled matrix multiplication and top-k selection over two vector tables."""
