"""edupanel: Spark jobs that turn scattered higher-education tables into a provider-by-year panel.

Sub-packages:

* ``sources``   - typed readers and writers for the raw tables (Parquet or CSV).
* ``functions`` - column expressions: text tokens, keyword tests, safe arithmetic, rounding.
* ``operators`` - generic DataFrame operators (category shares, diversity, masks, imputation,
  calibration, validation, keyed merges).
* ``plans``     - the higher-education jobs built from those operators.
* ``streaming`` - incremental versions of the decision and load aggregates.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in tasks travel with the job, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
