"""Reconcile large keyed tables on Spark.

The main entry points:

* ``Comparison`` aligns two DataFrames on a key and reports statuses, counts and
  evidence as DataFrames.
* ``Rules``, ``SourceRef`` and ``Definition`` describe a named comparison.
* ``reconcile_run`` and ``reconcile_many`` run named comparisons end to end and write
  their evidence bundles.
"""

from parity.operators.compare import Comparison
from parity.plans.jobs import reconcile_live, reconcile_many, reconcile_run
from parity.spec import Definition, Rules, SourceRef

__all__ = ["Comparison", "Definition", "Rules", "SourceRef", "reconcile_live", "reconcile_many", "reconcile_run"]
