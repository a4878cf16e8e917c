"""Reusable DataFrame operators for building jobs.

All operators tolerate data skew: hot keys are pre-aggregated before a shuffle, split into slices,
or joined in a way that lets adaptive query execution (AQE) split the skewed partitions.
"""
