"""Operators that prepare text for training language models.

Document operators read the columns `doc_id` and `text`; page operators read `page_id`, `url` and
`html`. Unless an operator documents otherwise:

- it returns one row per input row, so duplicates are preserved;
- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- each text is processed in full regardless of length, using roughly 30 times its size in memory;
- an empty input produces an empty result with the usual schema;
- extra columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
