"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and output.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` (for web pages:
``page_id``, ``url`` and ``html``). Reporting operators read only these columns. Operators that
filter or repeat documents pass all other columns through, regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
