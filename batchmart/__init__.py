"""batchmart: batch analytics for a web shop's sales and for daily security prices.

Every job is a Spark DataFrame/SQL plan. Operators in ``batchmart.operators`` take
DataFrames and return DataFrames; ``batchmart.plans`` holds the end-to-end jobs that
read the stored tables, run the operators and write tables or files;
``batchmart.streaming`` keeps results current while inputs arrive as streams.

The few pandas functions that run inside Spark tasks are shipped with the task by
value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
