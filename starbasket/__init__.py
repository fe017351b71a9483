"""Review analytics and exact frequent-itemset mining on Spark DataFrames.

Jobs are defined in ``plans`` (batch), ``streaming`` and ``models``, and are built from ``operators``,
``functions`` and ``sources``. Run ``python -m starbasket --help`` to list them.
"""

__version__ = "0.1.0"
