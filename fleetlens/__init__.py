"""fleetlens: fleet-wide infrastructure telemetry on Spark.

Three families of jobs, all DataFrame-in / DataFrame-out:

* database health checks over landed monitoring exports
  (:mod:`fleetlens.operators.checks`, verdicts in :mod:`fleetlens.operators.verdicts`);
* the virtual-machine audit log and lifecycle-event feed
  (:mod:`fleetlens.operators.audit`, :mod:`fleetlens.operators.lifecycle`);
* JVM metric documents (:mod:`fleetlens.operators.metrics`).

Runnable jobs over whole table folders live in :mod:`fleetlens.plans`, streaming
forms in :mod:`fleetlens.streaming`.
"""

__version__ = "0.1.0"
