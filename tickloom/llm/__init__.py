"""Operators that prepare a text corpus for language-model training.

Each operator takes and returns DataFrames. ``documents`` have ``doc_id`` and ``text`` columns;
``pages`` have ``page_id``, ``url`` and ``html``. Additional columns may have any name and are
either ignored or passed through unchanged. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
