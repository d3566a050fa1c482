"""chronoflow: event-analytics jobs on Spark DataFrames and Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a small
function returning several outputs) that composes with ``DataFrame.transform``.
Jobs that read the raw tables live in :mod:`chronoflow.plans`; streaming
drivers of the same logic live in :mod:`chronoflow.streaming`.
"""

__version__ = "0.1.0"
