"""Models trained on term weights.

All data that scales with the corpus or its vocabulary stays distributed on the cluster. Only
a fixed number of aggregates is collected to the driver per iteration.
"""
