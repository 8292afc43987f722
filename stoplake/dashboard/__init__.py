"""Datasets for the interactive dashboard, computed for batches of saved filters."""
