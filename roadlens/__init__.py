"""roadlens: Spark analytics for vehicle sightings at road checkpoints.

The package is a set of DataFrame -> DataFrame operators (``roadlens.operators``),
column expressions (``roadlens.functions``), readers (``roadlens.sources``),
writers (``roadlens.sinks``), Structured Streaming jobs (``roadlens.streaming``)
and end-to-end plans that run them over a folder of tables (``roadlens.plans``).
"""

__version__ = "0.1.0"
