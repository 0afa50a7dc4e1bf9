"""Text preprocessing for LLM training: scanning, filtering, deduplication, formatting and mixing.

All operators process the full text and treat null text as an empty string. Those that add columns
preserve all input rows and columns, but overwrite an input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
