"""Streaming forms of the jobs: the audit log, the metric index and lifecycle pairing.

Each job reads landed files as a stream with their declared schema, keeps its
progress in a checkpoint folder and writes each micro-batch idempotently, so
a restarted job neither loses nor repeats output. The ``*_stream(spark,
root)`` functions run a job over the tables under ``root`` until every landed
file is processed and return the result as it stands.
"""

from fleetlens.streaming.audit import audit_log_stream, site_audit_stream
from fleetlens.streaming.lifecycle import pair_events_stream
from fleetlens.streaming.metrics import jvm_metric_stream

__all__ = ["audit_log_stream", "site_audit_stream", "pair_events_stream", "jvm_metric_stream"]
