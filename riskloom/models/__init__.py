"""Boosted-tree models: training, the registry, and scoring."""
