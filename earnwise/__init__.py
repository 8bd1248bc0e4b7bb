"""earnwise: income-survey cleaning, encoding and tree regression as Spark jobs.

Subpackages: ``sources`` (readers, raw-file ingest, CSV sinks), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (whole jobs, the savable scoring unit
and tree models) and ``streaming`` (Structured Streaming jobs). Run ``python -m earnwise --list``
for the command-line jobs.
"""

__version__ = "0.1.0"
