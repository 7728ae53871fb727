"""Operators for preparing language-model training data on Spark.

Each module holds one operator; ``queries`` applies them to the shared corpus
tables. Python steps run on the executors' Python workers. The package is sent
there with each job, so the workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
