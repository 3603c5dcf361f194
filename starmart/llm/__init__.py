"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks, so executors need only its third-party dependencies, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
