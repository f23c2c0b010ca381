"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null id are dropped, because results could not be traced back to them;
- every other row is treated as a document, including duplicate rows;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
