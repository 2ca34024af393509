"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Each row is a separate document, even if its id is null or duplicated.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
