"""snapflow: turn feeds of nested, repeatedly re-fetched records into current-state tables.

The package is a set of DataFrame -> DataFrame operators (``operators``), scalar column
functions (``functions``), readers and writers (``sources``), composed batch jobs
(``plans``) and Structured Streaming jobs (``streaming``). Everything runs as Spark
DataFrame plans; paths and the clock are always arguments.
"""

__version__ = "0.1.0"
