"""panelkit: Spark jobs for monthly company revenue panels.

The library ingests landed revenue filing pages and JSON feeds into a clean
``(date, code)`` panel, keeps that panel current with batch or streaming
refreshes, and derives growth metrics and dashboard report tables from it.
Every operator is a lazy ``DataFrame -> DataFrame`` function; only the jobs in
``panelkit.plans`` and ``panelkit.streaming`` read tables and write results.
"""

__version__ = "0.3.0"
