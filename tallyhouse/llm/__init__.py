"""Operators that prepare a text corpus for language model training.

All operators follow three conventions. A ``doc_id`` identifies one text, so rows with the same ID
are duplicates. Null text is treated as an empty string. Required columns are selected by name, so
inputs may contain extra columns with any names.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallyhouse)
