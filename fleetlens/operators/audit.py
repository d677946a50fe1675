"""The virtual-machine audit log, rebuilt from row-change feeds.

Database triggers write one audit row per changed attribute and later amend
rows in place: a VM's first configuration name replaces the ``'None'``
placeholder, hardware updates made while the VM is still unnamed overwrite
earlier values, the first site IP activates the VM, and an IP change rewrites
the IP of earlier rows. DataFrames cannot amend rows, so this module computes
the final log directly:

1. rows are emitted from the three feeds exactly as the triggers would write
   them (``vm_created`` ... ``disk_resized``);
2. every amendment is reduced to a per-VM *fact* by aggregation -- first name,
   last unnamed hardware image, activation IP, last IP change -- each with the
   position in the log at which it happened;
3. each row is joined to its VM's facts once and takes the value of the
   latest fact written after it, else the value it had when written.

Because facts are aggregates (partial aggregation before the shuffle) and the
join is on ``(area, vm_id)``, no step pairs rows within a VM and the work
spreads over VMs. A row's position is its id, ``seq * 8 + position + 1``,
with positions 0-3 for mem, cpu, nic, disk, 4 for ip and 0 for disk_space;
the ids rise with ``seq`` per site and need no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_edges

SITE_PREFIX = "162"
NO_NAME = "None"
NO_IP = "-1"

# Hardware attributes: (hd_type, image field, position in the id).
HARDWARE = [("mem", "mem_size_mb", 0), ("cpu", "num_vcpu", 1), ("nic", "num_nic", 2), ("disk", "num_disk", 3)]
IP_POSITION = 4
NO_END = 2 ** 63 - 1

AUDIT_COLUMNS = ["id", "area", "vm_id", "vm_name", "ip_addr", "op_type", "hd_type", "old_value", "new_value",
                 "event_time", "comment", "vdevice_id", "update_key", "lun_uuid"]
# The columns that later changes amend.
AMENDED = ["vm_name", "ip_addr", "new_value"]

_VM = ["area", "vm_id"]


def distinct_feed(feed: DataFrame, copies: bool = True) -> DataFrame:
    """A feed with exported copies removed: rows with equal ``(area, seq)`` are copies.

    A job that uses a feed many times removes them once and then passes ``copies=False``
    to the functions below, which otherwise each sort and shuffle the feed for it.
    """
    return feed.dropDuplicates(["area", "seq"]) if copies else feed


def ip_fact_id(seq: Column) -> Column:
    """Log position of an IP fact: just after the hardware rows of the same change."""
    return seq * 8 + IP_POSITION + 1


# ---------------------------------------------------------------------------
# Rows as first written.

def _site_move(prefix: str) -> Column:
    """Whether an update gives the VM another IP that starts with the site's prefix."""
    new_ip = F.col("after.ip_address")
    return (F.col("op") == "UPDATE") & new_ip.startswith(prefix) & ~new_ip.eqNullSafe(F.col("before.ip_address"))


def _logged_move() -> Column:
    """Whether an update's IP change is logged: both IPs known, the guest state unchanged."""
    return ((F.col("op") == "UPDATE") & (F.col("before.ip_address") != F.col("after.ip_address"))
            & (F.col("before.guest_state") == F.col("after.guest_state")))


def vm_rows(vm_changes: DataFrame, copies: bool = True) -> DataFrame:
    """Every log row that changes of VMs write: four per insert and delete, one per changed attribute and IP of an update.

    One pass over the feed, from which copies are removed once.
    """
    zero = F.lit(0).cast("bigint")
    null = F.lit(None).cast("bigint")
    inserted, deleted = F.col("op") == "INSERT", F.col("op") == "DELETE"
    op_type = F.when(inserted, 2).when(deleted, 3).otherwise(1)

    def row(hd_type: str, pos: int, old: Column, new: Column, comment: Column, own_ip: Column) -> Column:
        return F.struct(F.lit(hd_type).alias("hd_type"), F.lit(pos).alias("pos"), op_type.alias("op_type"),
                        old.alias("old_value"), new.alias("new_value"), comment.alias("comment"), own_ip.alias("own_ip"))

    text = F.lit(None).cast("string")
    rows = []
    for hd_type, field, pos in HARDWARE:
        old, new = F.col(f"before.{field}"), F.col(f"after.{field}")
        # SQL comparison on purpose: a change to or from NULL is not logged.
        rows.append(F.when(inserted | deleted | (old != new), row(
            hd_type, pos, F.when(inserted, zero).otherwise(old), F.when(deleted, zero).otherwise(new), text, text)))
    rows.append(F.when(_logged_move(), row("ip", IP_POSITION, null, null, F.col("before.ip_address"), F.col("after.ip_address"))))
    return distinct_feed(vm_changes, copies).select("area", "seq", "vm_id", F.col("ts").alias("event_time"),
                                            F.inline(F.array_compact(F.array(*rows))))


def disk_rows(disk_changes: DataFrame, disk_backing: DataFrame | None = None, copies: bool = True) -> DataFrame:
    """Every log row that changes of disks write: one per addition, removal and change of capacity.

    An addition has the storage unit that the backing map gives for its disk; a
    removal has it if the disk was added before; a resized disk has none.
    Without a map there are no storage units.
    """
    disk = ["area", "vm_id", "update_key"]
    inserted, deleted = F.col("op") == "INSERT", F.col("op") == "DELETE"
    side = F.when(deleted, F.col("before")).otherwise(F.col("after"))
    capacity = lambda image: strip_edges(F.col(f"{image}.hardware_device_capacity_in")).try_cast("bigint")
    zero = F.lit(0).cast("bigint")
    changes = distinct_feed(disk_changes, copies).select(
        "area", "seq", "vm_id", F.lit("disk_space").alias("hd_type"), F.lit(0).alias("pos"),
        F.when(inserted, 2).when(deleted, 3).otherwise(1).alias("op_type"),
        F.when(inserted, zero).otherwise(capacity("before")).alias("old_value"),
        F.when(deleted, zero).otherwise(capacity("after")).alias("new_value"), F.col("ts").alias("event_time"),
        side["vdevice_id"].alias("vdevice_id"), side["update_key"].alias("update_key"))
    changed = (F.col("op_type") != 1) | (F.col("old_value") != F.col("new_value"))
    if disk_backing is None:
        return changes.filter(changed).withColumn("lun_uuid", F.lit(None).cast("string"))
    units = disk_backing.dropDuplicates(disk).select(*disk, F.col("device_backing_lun_uuid").alias("lun"))
    first_added = F.min(F.when(F.col("op_type") == 2, F.col("seq"))).over(Window.partitionBy(*disk))
    return (changes.join(units, disk, "left").withColumn("added", first_added)
            .filter(changed)
            .withColumn("lun_uuid", F.when((F.col("op_type") == 2) | ((F.col("op_type") == 3) & (F.col("added") < F.col("seq"))), F.col("lun")))
            .drop("lun", "added"))


def written_rows(vm_changes: DataFrame, disk_changes: DataFrame, disk_backing: DataFrame, copies: bool = True) -> DataFrame:
    """Every log row in one shape, as first written, with its position in the log as ``row_id``."""
    rows = vm_rows(vm_changes, copies).unionByName(disk_rows(disk_changes, disk_backing, copies), allowMissingColumns=True)
    return rows.withColumn("row_id", F.col("seq") * 8 + F.col("pos") + 1)


# ---------------------------------------------------------------------------
# Per-VM facts.

def _lives(changes: DataFrame) -> DataFrame:
    """Each insert of a VM id with the span of log positions it answers for, ``life_from`` to before ``life_to``.

    An id may be inserted again after its VM was deleted. The first life also
    takes what the feed holds from before its insert.
    """
    order = Window.partitionBy(*_VM).orderBy("seq")
    return changes.filter(F.col("op") == "INSERT").select(
        *_VM, F.col("seq").alias("insert_seq"), F.col("ts").alias("insert_ts"),
        F.when(F.lag("seq").over(order).isNull(), F.lit(0)).otherwise(F.col("seq")).alias("life_from"),
        F.coalesce(F.lead("seq").over(order), F.lit(NO_END)).alias("life_to"))


def in_life(rows: DataFrame, lives: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the columns of the life of their VM that their ``seq`` falls into."""
    own = lives.withColumnsRenamed({"area": "__area", "vm_id": "__vm"})
    same = ((F.col("area") == F.col("__area")) & (F.col("vm_id") == F.col("__vm"))
            & (F.col("seq") >= F.col("life_from")) & (F.col("seq") < F.col("life_to")))
    return rows.join(own, same, how).drop("__area", "__vm")


def vm_facts(vm_changes: DataFrame, vm_names: DataFrame, prefix: str = SITE_PREFIX, copies: bool = True) -> DataFrame:
    """One row per life of each VM seen in the feeds, with every fact the amendments need.

    Of the life: ``insert_seq/insert_ts``, ``delete_seq/delete_ts``,
    ``first_name/first_name_seq`` (first name after the insert) and
    ``activation_seq/activation_ip`` (first site IP before the delete). Of the
    VM as a whole: ``first_any_name_seq`` (first name at all, which ends the
    unnamed period), ``last_ip_seq/last_ip`` (last logged IP change) and
    ``settled_<hd_type>`` (seq and value of the attribute's last change made
    while the VM was unnamed). A VM without an insert has one row.
    """
    changes, names = distinct_feed(vm_changes, copies), distinct_feed(vm_names, copies)
    lives = _lives(changes)
    life = [*_VM, "insert_seq"]
    later = F.col("seq") > F.col("insert_seq")
    at_site = F.when(_site_move(prefix), F.col("seq"))
    deleted = F.when(F.col("op") == "DELETE", F.col("seq"))
    marks = (in_life(changes.filter(_site_move(prefix) | (F.col("op") == "DELETE")), lives, "inner").filter(later)
             .groupBy(*life).agg(
                 F.min(deleted).alias("first_delete_seq"), F.max(deleted).alias("delete_seq"), F.max_by("ts", deleted).alias("delete_ts"),
                 F.min(at_site).alias("site_seq"), F.min_by("after.ip_address", at_site).alias("site_ip")))
    named = (in_life(names, lives, "inner").filter(later)
             .groupBy(*life).agg(F.min_by("name", "seq").alias("first_name"), F.min("seq").alias("first_name_seq")))
    any_name = names.groupBy(*_VM).agg(F.min("seq").alias("first_any_name_seq"))
    unnamed = F.col("first_any_name_seq").isNull() | (F.col("seq") < F.col("first_any_name_seq"))
    moved = F.when(_logged_move(), F.col("seq"))
    settled = [F.max(F.when(unnamed & (F.col("op") == "UPDATE") & (F.col(f"before.{field}") != F.col(f"after.{field}")),
                            F.struct("seq", F.col(f"after.{field}").alias("value")))).alias(f"settled_{hd}") for hd, field, _ in HARDWARE]
    whole = (changes.join(any_name, _VM, "full").groupBy(*_VM).agg(
        F.max("first_any_name_seq").alias("first_any_name_seq"), F.max(moved).alias("last_ip_seq"),
        F.max_by("after.ip_address", moved).alias("last_ip"), *settled))
    active = F.col("site_seq") < F.coalesce("first_delete_seq", F.lit(NO_END))
    return (whole.join(lives, _VM, "left").join(marks, life, "left").join(named, life, "left")
            .withColumns({"life_from": F.coalesce("life_from", F.lit(0)), "life_to": F.coalesce("life_to", F.lit(NO_END)),
                          "activation_seq": F.when(active, F.col("site_seq")), "activation_ip": F.when(active, F.col("site_ip"))})
            .drop("first_delete_seq", "site_seq", "site_ip"))


def fact_seqs() -> list[Column]:
    """The changes and names that the facts of a row of :func:`vm_facts` rest on, by seq."""
    return [*map(F.col, ["activation_seq", "last_ip_seq", "first_name_seq", "first_any_name_seq"]),
            *[F.col(f"settled_{hd_type}.seq") for hd_type, _, _ in HARDWARE]]


def _name_at(seq: Column, created: Column) -> Column:
    """Name of the VM in the log: creation rows are backfilled; others as of their seq."""
    named_before = F.col("first_name_seq").isNotNull() & (F.col("first_name_seq") < seq)
    return F.when((created & F.col("first_name").isNotNull()) | named_before, F.col("first_name")).otherwise(F.lit(NO_NAME))


def _ip_at(row_id: Column, op_type: Column) -> Column:
    """Final IP of a non-ip row: the latest IP fact written after it, else the IP it was written with.

    Facts are the VM's last IP change (amends every earlier non-ip row) and its
    activation (amends earlier creation rows only). The IP a row was written
    with is the latest fact before it that the VM's state had recorded, else
    ``'-1'``.
    """
    c_id = ip_fact_id(F.col("last_ip_seq"))
    a_id = ip_fact_id(F.col("activation_seq"))
    c_after = c_id.isNotNull() & (c_id > row_id)
    a_after = (op_type == 2) & a_id.isNotNull() & (a_id > row_id)
    c_before = c_id.isNotNull() & (c_id < row_id) & F.col("insert_seq").isNotNull() & (
        F.col("last_ip_seq") > F.col("insert_seq"))
    a_before = a_id.isNotNull() & (a_id < row_id)
    return (F.when(c_after & a_after, F.when(a_id > c_id, F.col("activation_ip")).otherwise(F.col("last_ip")))
            .when(c_after, F.col("last_ip"))
            .when(a_after, F.col("activation_ip"))
            .when(c_before & a_before, F.when(a_id > c_id, F.col("activation_ip")).otherwise(F.col("last_ip")))
            .when(c_before, F.col("last_ip"))
            .when(a_before, F.col("activation_ip"))
            .otherwise(F.lit(NO_IP)))


def _settled_value() -> Column:
    """A hardware row's new value: the attribute's last one from the unnamed period, if that came later."""
    value = F.col("new_value")
    for hd_type, _, _ in HARDWARE:
        fact = F.col(f"settled_{hd_type}")
        value = F.when((F.col("hd_type") == hd_type) & F.col("op_type").isin(1, 2) & (fact["seq"] > F.col("seq")),
                       fact["value"]).otherwise(value)
    return value


def amended(rows: DataFrame, facts: DataFrame, *kept: str) -> DataFrame:
    """The log rows as the facts leave them, in the columns of the log and those named in ``kept``.

    Amending rows again with facts from a feed that has grown gives what the
    whole feed would, as long as it grew at its end.
    """
    created = (F.col("op_type") == 2) & (F.col("hd_type") != "disk_space")
    ip = F.when(F.col("hd_type") == "ip", F.col("own_ip")).otherwise(_ip_at(F.col("row_id"), F.col("op_type")))
    return in_life(rows, facts).select(
        F.col("row_id").alias("id"), "area", "vm_id", _name_at(F.col("seq"), created).alias("vm_name"), ip.alias("ip_addr"),
        "op_type", "hd_type", "old_value", _settled_value().alias("new_value"), "event_time", "comment", "vdevice_id",
        "update_key", "lun_uuid", *kept)


# ---------------------------------------------------------------------------
# Public operators: each returns the rows or amendments its name says.

def vm_created(vm_changes: DataFrame) -> DataFrame:
    """Four op-2 rows per VM insert: mem, cpu, nic, disk from 0 to their first values."""
    return vm_rows(vm_changes.filter(F.col("op") == "INSERT")).select(
        "area", "seq", "vm_id", "hd_type", "op_type", "old_value", "new_value",
        F.lit(NO_NAME).alias("vm_name"), F.lit(NO_IP).alias("ip_addr"), "event_time")


def vm_deleted(vm_changes: DataFrame, vm_names: DataFrame) -> DataFrame:
    """Four op-3 rows per VM delete, from the last values to 0, with the VM's name and IP at that seq.

    The IP is found by an as-of lookup: the IPs that the VM's state took and
    the deletes are ordered by seq, and the latest IP is carried forward.
    """
    facts = vm_facts(vm_changes, vm_names)
    deleted = in_life(vm_rows(vm_changes.filter(F.col("op") == "DELETE")), facts)
    moves = in_life(distinct_feed(vm_changes).filter(_logged_move()), facts, "inner").filter(F.col("seq") > F.col("insert_seq"))
    taken = moves.select(*_VM, "insert_seq", "seq", F.col("after.ip_address").alias("state_ip")).unionByName(
        facts.filter(F.col("activation_seq").isNotNull())
        .select(*_VM, "insert_seq", F.col("activation_seq").alias("seq"), F.col("activation_ip").alias("state_ip")))
    before = Window.partitionBy(*_VM, "insert_seq").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (deleted.unionByName(taken, allowMissingColumns=True)
            .withColumn("ip_addr", F.coalesce(F.last("state_ip", ignorenulls=True).over(before), F.lit(NO_IP)))
            .filter(F.col("hd_type").isNotNull())
            .select("area", "seq", "vm_id", "hd_type", "op_type", "old_value", "new_value",
                    _name_at(F.col("seq"), F.lit(False)).alias("vm_name"), "ip_addr", "event_time"))


def hardware_changes(vm_changes: DataFrame) -> DataFrame:
    """An op-1 row per update and changed attribute (both values known and different)."""
    return vm_rows(vm_changes.filter(F.col("op") == "UPDATE")).filter(F.col("hd_type") != "ip").select(
        "area", "seq", "vm_id", "hd_type", "op_type", "old_value", "new_value", "event_time")


def ip_changes(vm_changes: DataFrame) -> DataFrame:
    """An op-1 ``ip`` row per IP change with unchanged guest state; the old IP is the comment."""
    return vm_rows(vm_changes.filter(_logged_move())).filter(F.col("hd_type") == "ip").select(
        "area", "seq", "vm_id", "op_type", "hd_type", "comment", F.col("own_ip").alias("ip_addr"), "event_time")


def settle_provisional(vm_changes: DataFrame, vm_names: DataFrame) -> DataFrame:
    """Final ``new_value`` of every creation and hardware row after unnamed-period updates."""
    rows = vm_rows(vm_changes.filter(F.col("op") != "DELETE")).filter(F.col("hd_type") != "ip")
    return in_life(rows, vm_facts(vm_changes, vm_names)).select(
        "area", "seq", "hd_type", "vm_id", _settled_value().alias("new_value"))


def activate_on_first_ip(vm_changes: DataFrame, vm_names: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """The update at which each VM first left ``create`` for ``exist`` by getting a site IP."""
    active = vm_facts(vm_changes, vm_names, prefix).filter(F.col("activation_seq").isNotNull())
    return active.groupBy(*_VM).agg(F.min("activation_seq").alias("seq"), F.min_by("activation_ip", "activation_seq").alias("ip_addr")).select(
        *_VM, "seq", "ip_addr", F.lit("create").alias("from_status"), F.lit("exist").alias("to_status"))


def backfill_names(vm_changes: DataFrame, vm_names: DataFrame) -> DataFrame:
    """The first name after each insert, on the creation rows that it wrote."""
    facts = vm_facts(vm_changes, vm_names).filter(F.col("first_name").isNotNull())
    return in_life(vm_rows(vm_changes.filter(F.col("op") == "INSERT")), facts, "inner").select(
        "area", "seq", "hd_type", "vm_id", F.col("first_name").alias("vm_name"))


def vm_state(vm_changes: DataFrame, vm_names: DataFrame, prefix: str = SITE_PREFIX,
             facts: DataFrame | None = None) -> DataFrame:
    """Current inventory: one row per VM ever inserted, from its latest insert on.

    Status is ``drop`` once deleted, ``exist`` once activated, else ``create``.
    The IP is the later of the activation IP and the last logged IP change
    after the insert. ``facts`` may pass in :func:`vm_facts` of the same feeds,
    already computed.
    """
    facts = facts if facts is not None else vm_facts(vm_changes, vm_names, prefix)
    f = facts.filter(F.col("insert_seq").isNotNull() & (F.col("life_to") == NO_END))
    c_ok = F.col("last_ip_seq").isNotNull() & (F.col("last_ip_seq") > F.col("insert_seq"))
    a_ok = F.col("activation_seq").isNotNull()
    ip = (F.when(c_ok & a_ok, F.when(F.col("activation_seq") > F.col("last_ip_seq"), F.col("activation_ip"))
                 .otherwise(F.col("last_ip")))
          .when(c_ok, F.col("last_ip")).when(a_ok, F.col("activation_ip")))
    status = (F.when(F.col("delete_seq").isNotNull(), F.lit("drop"))
              .when(a_ok, F.lit("exist")).otherwise(F.lit("create")))
    return f.select("area", "vm_id", F.coalesce("first_name", F.lit(NO_NAME)).alias("vm_name"),
                    ip.alias("ip_addr"), status.alias("status"), F.col("insert_ts").alias("create_time"),
                    F.col("delete_ts").alias("drop_time"))


def _disk_operator(disk_changes: DataFrame, disk_backing: DataFrame | None, op_type: int) -> DataFrame:
    return disk_rows(disk_changes, disk_backing).filter(F.col("op_type") == op_type).select(
        "area", "seq", "vm_id", "op_type", "hd_type", "old_value", "new_value", "vdevice_id", "update_key", "lun_uuid", "event_time")


def disk_added(disk_changes: DataFrame, disk_backing: DataFrame) -> DataFrame:
    """An op-2 ``disk_space`` row per new disk, with its storage unit from the backing map."""
    return _disk_operator(disk_changes.filter(F.col("op") == "INSERT"), disk_backing, 2)


def disk_removed(disk_changes: DataFrame, disk_backing: DataFrame) -> DataFrame:
    """An op-3 ``disk_space`` row per removed disk, with the storage unit of its addition."""
    return _disk_operator(disk_changes.filter(F.col("op") != "UPDATE"), disk_backing, 3)


def disk_resized(disk_changes: DataFrame) -> DataFrame:
    """An op-1 ``disk_space`` row per capacity change; no storage unit."""
    return _disk_operator(disk_changes.filter(F.col("op") == "UPDATE"), None, 1)


def audit_log(vm_changes: DataFrame, disk_changes: DataFrame, vm_names: DataFrame, disk_backing: DataFrame,
              prefix: str = SITE_PREFIX, facts: DataFrame | None = None) -> DataFrame:
    """The whole 14-column audit log with every amendment applied.

    ``facts`` may pass in :func:`vm_facts` of the same feeds, already stored,
    so that a job also building the inventory aggregates the feeds once.
    """
    facts = facts if facts is not None else vm_facts(vm_changes, vm_names, prefix)
    return amended(written_rows(vm_changes, disk_changes, disk_backing), facts)


# ---------------------------------------------------------------------------
# Publishing the log.

def reconcile_ips(audit: DataFrame, state: DataFrame) -> DataFrame:
    """Rows take their VM's current IP where they hold ``'-1'`` or a different IP.

    A row with a NULL IP, or whose VM has no state or no state IP, keeps its value.
    """
    s = state.select(*_VM, F.col("ip_addr").alias("state_ip"))
    j = audit.join(s, _VM, "left")
    fix = F.col("ip_addr").isNotNull() & F.col("state_ip").isNotNull() & (
        (F.col("ip_addr") == NO_IP) | (F.col("ip_addr") != F.col("state_ip")))
    return j.withColumn("ip_addr", F.when(fix, F.col("state_ip")).otherwise(F.col("ip_addr"))).drop("state_ip")


def unit_disks(audit: DataFrame) -> DataFrame:
    """How many log rows name each storage unit for each disk: the index that shared disks are found with.

    Counts of separate parts of the log add up to those of the whole.
    """
    return (audit.filter(F.col("lun_uuid").isNotNull()).groupBy("lun_uuid", "area", "vm_id", "update_key")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def mark_shared_disks(audit: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Disk rows of the highest VM sharing a storage unit, flagged ``shared``.

    A LUN is shared when more than one row of the whole log carries it (rows,
    not VMs). Its highest ``vm_id`` and that VM's update keys on those rows
    identify the disks whose sizes report as zero. ``units`` may pass in
    :func:`unit_disks` of the whole log when ``audit`` is only a part of it.
    Counts are partial before the shuffle, and rows rejoin them on ``(lun,
    vm_id)``, so a LUN shared by thousands of VMs does not gather its rows in one task.
    """
    units = units if units is not None else unit_disks(audit)
    luns = (units.groupBy("lun_uuid").agg(F.sum("n_rows").alias("n"), F.max("vm_id").alias("top_vm"))
            .filter(F.col("n") > 1).select("lun_uuid", F.col("top_vm").alias("vm_id")))
    pairs = units.join(luns, ["lun_uuid", "vm_id"], "left_semi").select("area", "vm_id", "update_key").distinct()
    return (audit.filter(F.col("hd_type") == "disk_space")
            .join(pairs, ["area", "vm_id", "update_key"], "left_semi")
            .select("area", "id", "vm_id", "update_key", F.lit(True).alias("shared")))


def normalize_changes(reconciled: DataFrame, shared: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Published change records: operation names, unit conversion, shared disks zeroed, local time."""
    flags = shared.select("area", "id", "shared")
    j = reconciled.join(flags, ["area", "id"], "left")
    is_shared = F.coalesce(F.col("shared"), F.lit(False))

    def value(col: str) -> Column:
        v = F.col(col)
        return (F.when(v.isNull(), F.lit(0).cast("bigint"))
                .when(is_shared, F.lit(0).cast("bigint"))
                .when(F.col("hd_type") == "disk_space", F.call_function("div", F.call_function("div", v, F.lit(1024)),
                                                                        F.lit(1024)))
                .when(F.col("hd_type") == "mem", F.call_function("div", v, F.lit(1024)))
                .otherwise(v)).cast("bigint")

    event_type = (F.when(F.col("op_type") == 1, F.lit("update")).when(F.col("op_type") == 2, F.lit("insert"))
                  .when(F.col("op_type") == 3, F.lit("delete")))
    return j.select("area", "id", "vm_id", "vm_name", "ip_addr", event_type.alias("event_type"), "hd_type",
                    value("old_value").alias("old_value"), value("new_value").alias("new_value"),
                    (F.col("event_time") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))).alias("event_time"),
                    F.coalesce("comment", F.lit(NO_NAME)).alias("comment"))


def change_messages(normalized: DataFrame) -> DataFrame:
    """``(area, id, value)``: the JSON message of each change record; NULLs kept as JSON null."""
    body = F.struct("id", "vm_id", "vm_name", "ip_addr", "event_type", "hd_type", "old_value", "new_value",
                    F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("@timestamp"),
                    F.col("comment").alias("desc"), "area")
    return normalized.select("area", "id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publishable_changes(audit: DataFrame, state: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Reconcile, mark shared disks over the whole log, and normalize: the rows to publish."""
    return normalize_changes(reconcile_ips(audit, state), mark_shared_disks(audit), offset_hours)
