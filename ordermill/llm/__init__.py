"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a `text` column; those that compare documents also need an
integer `doc_id`. All operators handle edge cases the same way:

- Null text is treated as empty, empty input produces empty output, and text is never truncated.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- A document is identified by its id and text. Rows that match on both get the same result, rows
  that share only the id are distinct documents, and null ids sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
