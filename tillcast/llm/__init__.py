"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and packing.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that return input rows preserve all input columns, but overwrite any that share a name
  with an output column. Other operators ignore the columns they do not read.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
