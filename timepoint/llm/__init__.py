"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column; ``queries`` applies
them to a folder of tables. Unless an operator documents otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* empty input produces an empty result with the usual schema;
* other columns pass through regardless of name, but an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
