"""tickframe: market-data analytics on PySpark.

Turns landed price bars, company profiles, macro series and benchmark lookups
into analysis tables and machine-learning datasets with DataFrame plans over
all symbols at once. Jobs live in ``tickframe.plans`` (batch and store jobs)
and ``tickframe.streaming``; the DataFrame-to-DataFrame logic they compose is
in ``tickframe.operators``.
"""

__version__ = "0.1.0"
