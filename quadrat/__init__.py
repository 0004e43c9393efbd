"""quadrat: statistical analysis of large ecological tables on Apache Spark.

Operators take DataFrames and return DataFrames.  Model fits reduce the data
to small sufficient-statistic aggregates on the executors, so the driver only
ever handles results whose size does not grow with the row count.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python tasks (Arrow batch functions);
# pickling them by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
