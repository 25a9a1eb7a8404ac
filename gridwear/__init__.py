"""Reliability and risk analytics for electricity distribution assets, on Spark.

Given a fault log and an asset register, the library identifies chronically failing assets,
estimates each asset's probability of failure (PoF), weights it by the consequence of failure (CoF)
and ranks maintenance work. `gridwear.plans` contains the jobs, `gridwear.queries` the standalone
queries, and the other packages the DataFrame transformations that both are built from.
"""

__version__ = "0.1.0"
