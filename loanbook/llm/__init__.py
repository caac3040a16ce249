"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators follow these
conventions:

- Words are delimited by ASCII whitespace, and a null text has no words.
- Texts are never truncated.
- Scoring functions return `doc_id` and their own columns, one row per input row, including
  duplicate rows and null ids. Filters return a subset of the input rows with the same schema.
  Other input columns therefore never collide with output columns, whatever their names.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
