"""vCenter lifecycle events: normalize, pair begin/end halves, describe and publish.

A relocation, hot migration or clone is logged as a begin event and an end
event that share a task chain. Halves may arrive in either order, be doubled
or be missing. Pairing is the k-th begin with the k-th end (by ``event_id``)
within one family and key, computed with one running count per side and an
equi-join on ``(key, k)``: no pairs are enumerated within a key, so a key
with many halves costs linear work. Unpaired halves are reported, never
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = "vim.event."

# Begin and end event types of each paired family, and the operation it gives.
FAMILIES = {
    "relocate": ("VmBeingRelocatedEvent", "VmRelocatedEvent"),
    "migrate": ("VmBeingHotMigratedEvent", "VmMigratedEvent"),
    "clone": ("VmBeingClonedEvent", "VmClonedEvent"),
}
# Power event types and the operation each is reported as.
POWER_TYPES = {
    "VmGuestRebootEvent": "reboot", "VmResettingEvent": "reboot",
    "VmPoweredOffEvent": "shutdown", "VmGuestShutdownEvent": "shutdown",
    "DrsVmPoweredOnEvent": "poweron", "VmPoweredOnEvent": "poweron",
}
KNOWN_TYPES = [t for pair in FAMILIES.values() for t in pair] + list(POWER_TYPES)

NORMALIZED_COLUMNS = ["area", "event_id", "chain_id", "event_type", "event_time", "username", "vm_id",
                      "vm_name", "host_name", "datastore_name"]


def _stripped(col: Column) -> Column:
    return F.when(col.startswith(PREFIX), F.substring(col, F.lit(len(PREFIX) + 1), F.length(col))).otherwise(col)


def local_time(time: Column, offset_hours: int = 8) -> Column:
    return time + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def normalize_events(vm_events: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Events of the twelve lifecycle types, prefix stripped, shifted to local time.

    NULL user, host and datastore become ``'None'``; the VM name is kept.
    """
    return (vm_events.withColumn("event_type", _stripped(F.col("event_type")))
            .filter(F.col("event_type").isin(KNOWN_TYPES))
            .select("area", "event_id", "chain_id", "event_type",
                    local_time(F.col("create_time"), offset_hours).alias("event_time"),
                    F.coalesce("username", F.lit("None")).alias("username"), "vm_id", "vm_name",
                    F.coalesce("host_name", F.lit("None")).alias("host_name"),
                    F.coalesce("datastore_name", F.lit("None")).alias("datastore_name")))


def _ranked_halves(events: DataFrame, family: str, keys: list[str]) -> DataFrame:
    begin_type, end_type = FAMILIES[family]
    halves = (events.filter(F.col("event_type").isin(begin_type, end_type))
              .withColumn("is_begin", F.col("event_type") == begin_type))
    order = Window.partitionBy(*keys, "is_begin").orderBy("event_id")
    return halves.withColumn("k", F.row_number().over(order))


def pair_halves(events: DataFrame, family: str, keys: list[str]) -> DataFrame:
    """The k-th begin half of each key joined to its k-th end half, in the order of their event ids."""
    ranked = _ranked_halves(events, family, keys)
    b = ranked.filter("is_begin").select(*keys, "k", *[F.col(c).alias(f"b_{c}") for c in NORMALIZED_COLUMNS
                                                        if c not in keys])
    e = ranked.filter(~F.col("is_begin")).select(*keys, "k", *[F.col(c).alias(f"e_{c}") for c in NORMALIZED_COLUMNS
                                                                if c not in keys])
    return b.join(e, keys + ["k"], "inner")


def _first_arrived(col: str) -> Column:
    return F.when(F.col("b_event_id") < F.col("e_event_id"), F.col(f"b_{col}")).otherwise(F.col(f"e_{col}"))


def _pair_vm_moves(events: DataFrame, family: str) -> DataFrame:
    keys = ["area", "chain_id", "vm_id"]
    p = pair_halves(events, family, keys)
    return p.select(
        *keys, F.col("b_event_id").alias("begin_event_id"), F.col("e_event_id").alias("end_event_id"),
        F.lit(family).alias("event_type"), F.col("b_event_time").alias("event_time"),
        _first_arrived("username").alias("username"), _first_arrived("vm_name").alias("vm_name"),
        F.col("b_host_name").alias("from_host"), F.col("b_datastore_name").alias("from_ds"),
        F.col("e_host_name").alias("to_host"), F.col("e_datastore_name").alias("to_ds"))


def pair_relocations(events: DataFrame) -> DataFrame:
    """Relocation begin/end halves paired per ``(area, chain_id, vm_id)``."""
    return _pair_vm_moves(events, "relocate")


def pair_migrations(events: DataFrame) -> DataFrame:
    """Hot-migration begin/end halves paired per ``(area, chain_id, vm_id)``."""
    return _pair_vm_moves(events, "migrate")


def pair_clones(events: DataFrame) -> DataFrame:
    """Clone halves paired on the task chain alone; the end event names the new VM.

    The source VM (id, name, host) and the time always come from the begin half.
    """
    keys = ["area", "chain_id"]
    p = pair_halves(events, "clone", keys)
    return p.select(
        *keys, F.col("b_vm_id").alias("vm_id"), F.col("b_event_id").alias("begin_event_id"),
        F.col("e_event_id").alias("end_event_id"), F.lit("clone").alias("event_type"),
        F.col("b_event_time").alias("event_time"), _first_arrived("username").alias("username"),
        F.col("b_vm_name").alias("vm_name"), F.col("e_vm_name").alias("to_vm_name"),
        F.col("b_host_name").alias("from_host"), F.col("e_host_name").alias("to_host"))


def power_events(events: DataFrame) -> DataFrame:
    """Power events named reboot, shutdown or poweron; every row kept."""
    names = F.create_map(*[x for t, op in POWER_TYPES.items() for x in (F.lit(t), F.lit(op))])
    return (events.filter(F.col("event_type").isin(list(POWER_TYPES)))
            .select("area", "event_id", "chain_id", "vm_id", names[F.col("event_type")].alias("event_type"),
                    "event_time", "username", "vm_name"))


def vm_outages(power: DataFrame) -> DataFrame:
    """When each VM was down: from the shutdown that stopped it to the next start or reboot.

    Only the events at which a VM changes between up and down matter, so each
    outage is one such event and the time of the next one. ``up_ts`` is NULL
    while the VM is still down.
    """
    order = Window.partitionBy("area", "vm_id").orderBy("event_time", "event_id")
    down = F.col("event_type") == "shutdown"
    turns = (power.withColumn("down", down).withColumn("was_down", F.lag("down", 1, False).over(order))
             .filter(F.col("down") != F.col("was_down")))
    return (turns.withColumn("up_ts", F.lead("event_time").over(order)).filter("down")
            .select("area", "vm_id", F.col("event_id").alias("down_event_id"), F.col("event_time").alias("down_ts"),
                    "up_ts", F.timestamp_diff("SECOND", F.col("event_time"), F.col("up_ts")).alias("duration_s"),
                    "username"))


OPERATION_COLUMNS = ["area", "chain_id", "vm_id", "begin_event_id", "end_event_id", "event_type", "event_time",
                     "username", "vm_name", "to_vm_name", "from_host", "from_ds", "to_host", "to_ds"]


def operations(events: DataFrame) -> DataFrame:
    """All lifecycle operations in one shape: the three pairings and the power events."""
    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(
            "bigint" if c.endswith("_id") else "string").alias(c) for c in OPERATION_COLUMNS])

    power = power_events(events).withColumnRenamed("event_id", "begin_event_id")
    return (shaped(pair_relocations(events)).unionByName(shaped(pair_migrations(events)))
            .unionByName(shaped(pair_clones(events))).unionByName(shaped(power)))


def describe(ops: DataFrame) -> DataFrame:
    """Add the one-line ``desc`` of each operation."""
    vm = F.coalesce(F.col("vm_name"), F.lit("None"))
    head = F.lit("virtual machine ")
    t = F.col("event_type")
    relocate = F.concat(head, vm, F.lit(" relocate from "), F.col("from_host"), F.lit(","), F.col("from_ds"),
                        F.lit(" to "), F.col("to_host"), F.lit(","), F.col("to_ds"))
    migrate = (F.when(F.col("from_host") != F.col("to_host"),
                      F.concat(head, vm, F.lit(" migrate from "), F.col("from_host"), F.lit(" to "), F.col("to_host")))
               .when(F.col("from_ds") != F.col("to_ds"),
                     F.concat(head, vm, F.lit(" migrate from "), F.col("from_ds"), F.lit(" to "), F.col("to_ds")))
               .otherwise(F.lit("")))
    clone = F.concat(head, F.lit("clone from "), vm, F.lit(","), F.col("from_host"), F.lit(" to "),
                     F.coalesce(F.col("to_vm_name"), F.lit("None")), F.lit(","), F.col("to_host"))
    power = F.concat(head, vm, F.lit(" "), t)
    desc = (F.when(t == "relocate", relocate).when(t == "migrate", migrate)
            .when(t == "clone", clone).otherwise(power))
    return ops.withColumn("desc", desc)


def describe_events(events: DataFrame) -> DataFrame:
    """``(area, begin_event_id, event_type, desc)`` for every operation."""
    return describe(operations(events)).select("area", "begin_event_id", "event_type", "desc")


def _stamp(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")


def with_messages(described: DataFrame) -> DataFrame:
    """Add ``value``: the published JSON. Clones carry ``to_vm_name``; hosts and datastores are left out."""
    base = [F.col("chain_id"), F.col("event_type"), _stamp("event_time").alias("@timestamp"), F.col("username"),
            F.col("vm_id"), F.col("vm_name"), F.col("area"), F.col("desc")]
    opts = {"ignoreNullFields": "false"}
    plain = F.to_json(F.struct(*base), opts)
    cloned = F.to_json(F.struct(*base, F.col("to_vm_name")), opts)
    return described.withColumn("value", F.when(F.col("event_type") == "clone", cloned).otherwise(plain))


def lifecycle_messages(events: DataFrame) -> DataFrame:
    """``(area, begin_event_id, value)``: the JSON message of each operation."""
    return with_messages(describe(operations(events))).select("area", "begin_event_id", "value")


def unresolved_events(vm_events: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Raw events the pairing cannot use, with a reason.

    ``unknown_type``: not one of the twelve lifecycle types. ``unpaired``: a
    begin or end half that no pairing used. ``events`` is the normalized
    input the pairing ran on (computed from ``vm_events`` when omitted).
    """
    events = normalize_events(vm_events) if events is None else events
    unknown = (vm_events.filter(~_stripped(F.col("event_type")).isin(KNOWN_TYPES)
                                | F.col("event_type").isNull())
               .select("area", "event_id", "event_type", F.lit("unknown_type").alias("reason")))
    used = unpaired_halves(events).select("area", "event_id")
    raw_halves = vm_events.join(used, ["area", "event_id"], "left_semi").select(
        "area", "event_id", "event_type", F.lit("unpaired").alias("reason"))
    return unknown.unionByName(raw_halves)


def paired_ids(events: DataFrame) -> DataFrame:
    """``(area, event_id)`` of every half used by a pairing."""
    parts = []
    for pairing in (pair_relocations, pair_migrations, pair_clones):
        p = pairing(events)
        parts.append(p.select("area", F.col("begin_event_id").alias("event_id")))
        parts.append(p.select("area", F.col("end_event_id").alias("event_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpaired_halves(events: DataFrame) -> DataFrame:
    """Normalized begin/end halves that no pairing used (all columns kept)."""
    half_types = [t for pair in FAMILIES.values() for t in pair]
    halves = events.filter(F.col("event_type").isin(half_types))
    return halves.join(paired_ids(events), ["area", "event_id"], "left_anti")


def vm_placements(events: DataFrame, vm_changes: DataFrame, offset_hours: int = 8) -> DataFrame:
    """On which host and datastore each VM ran, from when to when, as its relocations and migrations tell.

    The first placement is where the first move came from; when it began isn't
    known. A move to the same place changes nothing. The last placement is open,
    or ends when the VM was deleted.
    """
    vm = ["area", "vm_id"]
    order = Window.partitionBy(*vm).orderBy("event_time", "begin_event_id")
    place = lambda side: F.struct(F.col(f"{side}_host").alias("host_name"), F.col(f"{side}_ds").alias("datastore_name"))
    moves = (pair_relocations(events).unionByName(pair_migrations(events))
             .select(*vm, "begin_event_id", "event_time", place("from").alias("origin"), place("to").alias("place"))
             .withColumn("before", F.lag("place").over(order)))
    first = F.when(F.col("before").isNull(), F.struct(F.lit(None).cast("bigint").alias("begin_event_id"), "origin.*", F.lit(None).cast("timestamp_ntz").alias("start_ts")))
    moved = F.when(~F.col("place").eqNullSafe(F.coalesce("before", "origin")), F.struct("begin_event_id", "place.*", F.col("event_time").alias("start_ts")))
    placements = moves.select(*vm, F.inline(F.array_compact(F.array(first, moved))))
    last = vm_changes.groupBy(*vm).agg(F.max_by(F.struct("op", "ts"), "seq").alias("last"))
    gone = last.filter(F.col("last.op") == "DELETE").select(*vm, local_time(F.col("last.ts"), offset_hours).alias("gone"))
    following = Window.partitionBy(*vm).orderBy(F.col("begin_event_id").isNotNull(), "start_ts", "begin_event_id")
    # Only the last placement has none after it.
    return (placements.withColumn("after", F.lead(F.struct("start_ts")).over(following)).join(gone, vm, "left")
            .select(*vm, "begin_event_id", "host_name", "datastore_name", "start_ts",
                    F.when(F.col("after").isNotNull(), F.col("after.start_ts"))
                    .when(F.col("gone").isNotNull(), F.greatest("gone", "start_ts")).alias("end_ts")))
