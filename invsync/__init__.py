"""invsync: reconcile infrastructure inventory with Spark.

Landed exports from hypervisors, clouds, network controllers, directories,
metric stores and vulnerability scanners are read as DataFrames, standardised
with built-in column expressions, resolved against shared dimensions and
merged into inventory tables by natural key.  Every merge reports one outcome
per input row (created, updated, noop, skipped or error) and can be previewed
without writing anything.
"""

__version__ = "0.1.0"
