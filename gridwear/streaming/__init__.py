"""Structured Streaming jobs that incrementally update tables as fault reports arrive.

Reports can arrive years late and must still be counted, so no watermarks are used. Instead, each
job's state size is independent of the number of reports. Checkpoints are stored alongside the
tables in the warehouse, and restarted jobs resume from them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
