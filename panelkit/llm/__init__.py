"""Jobs that turn a text corpus into training data.

Operators take and return DataFrames (or columns); :mod:`panelkit.llm.jobs`
applies them to the tables of a folder.  Helpers that run inside Python
workers travel with the job, so executors need the third-party packages but
not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
