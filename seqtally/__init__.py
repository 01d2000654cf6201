"""Spark jobs that build the periodic sequencing-run report.

The library reads submitted read runs, analysed runs and their feeds as
Spark DataFrames, cleans and merges them, resolves country spellings to ISO
codes and continents, and computes every figure, series and map dataset of
the report. All heavy work runs as DataFrame transformations; the driver only
sees single-row scalars and small manifests.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
