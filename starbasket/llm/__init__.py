"""Operators that turn a web crawl into training data for language models.

``jobs`` applies each operator to the tables in a data directory. Run ``python -m starbasket.llm --help``
to list the jobs. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
