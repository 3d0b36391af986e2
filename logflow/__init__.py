"""logflow: JSON-RPC gateway log analytics and fixed-width weather reports on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``. Jobs in :mod:`logflow.plans` chain them into the
end-to-end reports, :mod:`logflow.sinks` writes text and binary outputs, and
:mod:`logflow.streaming` keeps the reports current over streams of log lines or
weather records.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
