"""Jobs: each reads the tables of a folder, composes operators and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)`` where
``tables_dir`` holds ``<table>.parquet`` datasets (see
:mod:`panelkit.sources.catalog`).  Jobs that must leave files behind write
them under :func:`panelkit.sources.workspace.job_dir`.
"""
