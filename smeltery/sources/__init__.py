"""Readers and writers for landing files, their archive, and the warehouse directory."""
