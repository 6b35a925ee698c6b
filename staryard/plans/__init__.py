"""Warehouses assembled from the general operators."""
