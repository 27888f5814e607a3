"""Classify headlines by market impact using graph-based rules or a model trained on editors' labels."""
