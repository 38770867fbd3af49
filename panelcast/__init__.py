"""panelcast: clean, featurize and forecast many daily cash-machine series on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from native
Spark expressions, so a chain of them compiles into one Catalyst plan. Only the
sinks in :mod:`panelcast.sources` and the jobs in :mod:`panelcast.plans` and
:mod:`panelcast.streaming` run actions.
"""

__all__ = ["spec"]
