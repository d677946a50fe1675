"""Declared schemas of the landed telemetry tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps every job's
plan stable when a new file lands, and lets Parquet prune columns and push
filters from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VM_IMAGE = ("struct<mem_size_mb:bigint,num_vcpu:bigint,num_nic:bigint,num_disk:bigint,"
             "ip_address:string,guest_state:string>")
_DISK_IMAGE = "struct<vdevice_id:bigint,update_key:bigint,hardware_device_capacity_in:string>"

SCHEMAS: dict[str, str] = {
    # Database fleet.
    "db_collections": "db_id bigint, snapshot_ts timestamp_ntz, db_name string, collector string, error string",
    "db_sessions": ("db_id bigint, snapshot_ts timestamp_ntz, inst_id bigint, sid bigint, serial_no bigint, "
                    "username string, sql_id string, status string, wait_class string, event_no bigint, "
                    "event string, seconds_in_wait bigint, taddr string, logon_time timestamp_ntz"),
    "db_view_rows": ("db_id bigint, snapshot_ts timestamp_ntz, view_name string, inst_id bigint, "
                     "fields map<string,string>"),
    "db_awr_stats": ("db_id bigint, instance_number bigint, snap_id bigint, startup_time timestamp_ntz, "
                     "begin_interval_time timestamp_ntz, end_interval_time timestamp_ntz, stat_name string, "
                     "value bigint"),
    "db_publish_offsets": "db_id bigint, last_snapshot_ts timestamp_ntz",
    "db_limits": "db_id bigint, check_name string, parameter string, valid_from timestamp_ntz, value double",
    "db_late_exports": ("db_id bigint, snapshot_ts timestamp_ntz, line_no bigint, view_name string, inst_id bigint, "
                        "payload string"),
    # Virtual-machine sites.
    "vm_changes": (f"area string, seq bigint, ts timestamp_ntz, op string, vm_id bigint, "
                   f"before {_VM_IMAGE}, after {_VM_IMAGE}"),
    "vm_seed": ("area string, vm_id bigint, taken_ts timestamp_ntz, vm_name string, ip_addr string, status string, "
                "create_time timestamp_ntz"),
    "disk_changes": (f"area string, seq bigint, ts timestamp_ntz, op string, vm_id bigint, "
                     f"before {_DISK_IMAGE}, after {_DISK_IMAGE}"),
    "vm_names": "area string, seq bigint, ts timestamp_ntz, vm_id bigint, name string",
    "disk_backing": ("area string, vm_id bigint, update_key bigint, device_backing_lun_uuid string, "
                     "backing_file string"),
    "vm_events": ("area string, event_id bigint, chain_id bigint, event_type string, create_time timestamp_ntz, "
                  "username string, vm_id bigint, vm_name string, host_name string, datastore_name string"),
    # JVM metrics.
    "jvm_samples": ("section string, hostname string, sample_ts timestamp_ntz, object_name string, "
                    "attribute string, value_json string"),
    "jvm_watch_list": "section string, position int, object_name string, attributes array<string>",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(path: str) -> str:
    """A path a file stream can watch: a single landed file as a glob that only it matches, any other path as it is."""
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
