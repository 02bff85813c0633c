"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
