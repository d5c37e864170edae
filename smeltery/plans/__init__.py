"""Warehouse transformations as lazy DataFrame plans. Nothing in this package modifies a table."""
