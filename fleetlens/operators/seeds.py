"""VMs that a site already had when its auditing was switched on.

Their inserts lie before the feeds, so a seed table gives the name, IP and
status each of them started with. Only feed rows later than the time its seed
row was taken count for a seeded VM. As in :mod:`fleetlens.operators.audit`, amendments
are reduced to per-VM facts that every row joins once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import audit as au

_VM = ["area", "vm_id"]


def _seeds(vm_seed: DataFrame) -> DataFrame:
    return vm_seed.dropDuplicates(_VM)


def feed_after_seed(feed: DataFrame, vm_seed: DataFrame) -> DataFrame:
    """The seeded VMs' feed rows that their seed rows don't contain yet."""
    taken = _seeds(vm_seed).select(*_VM, "taken_ts")
    return feed.join(taken, _VM).filter(F.col("ts") > F.col("taken_ts")).select(*feed.columns)


def seeded_facts(vm_seed: DataFrame, changes: DataFrame, names: DataFrame, prefix: str = au.SITE_PREFIX) -> DataFrame:
    """One row per seeded VM: how it started, and what its later feed rows amount to.

    ``changes`` and ``names`` hold only rows after the seed, without inserts.
    ``activation_seq/activation_ip`` is the first site IP while the VM was
    ``init`` or ``create``, ``last_ip_seq/last_ip`` its last logged IP change,
    and ``first_name/first_name_seq`` the name that ended an unnamed period.
    """
    seq, new_ip, old_ip = F.col("seq"), F.col("after.ip_address"), F.col("before.ip_address")
    update, delete = F.col("op") == "UPDATE", F.col("op") == "DELETE"
    at_site = F.when(update & new_ip.startswith(prefix) & ~new_ip.eqNullSafe(old_ip), seq)
    moved = F.when(update & (old_ip != new_ip) & (F.col("before.guest_state") == F.col("after.guest_state")), seq)
    life = changes.groupBy(*_VM).agg(
        F.min(at_site).alias("site_seq"), F.min_by(new_ip, at_site).alias("site_ip"),
        F.max(moved).alias("last_ip_seq"), F.max_by(new_ip, moved).alias("last_ip"),
        F.min(F.when(delete, seq)).alias("first_delete_seq"),
        F.max_by("ts", F.when(delete, seq)).alias("drop_time"))
    named = (names.filter(F.col("name") != au.NO_NAME).groupBy(*_VM)
             .agg(F.min("seq").alias("first_name_seq"), F.min_by("name", "seq").alias("first_name")))
    waiting = F.col("status").isin("init", "create")
    active = waiting & (F.col("site_seq") < F.coalesce("first_delete_seq", F.lit(2 ** 63 - 1)))
    unnamed = F.col("vm_name") == au.NO_NAME
    return (_seeds(vm_seed).join(life, _VM, "left").join(named, _VM, "left")
            .select(*_VM, F.col("vm_name").alias("seed_name"), F.col("ip_addr").alias("seed_ip"),
                    F.col("status").alias("seed_status"), "create_time",
                    F.when(active, F.col("site_seq")).alias("activation_seq"),
                    F.when(active, F.col("site_ip")).alias("activation_ip"), "last_ip_seq", "last_ip",
                    F.col("first_delete_seq").isNotNull().alias("deleted"), "drop_time",
                    F.when(unnamed, F.col("first_name_seq")).alias("first_name_seq"),
                    F.when(unnamed, F.col("first_name")).alias("first_name")))


def facts_after_seed(vm_seed: DataFrame, vm_changes: DataFrame, vm_names: DataFrame, prefix: str = au.SITE_PREFIX) -> DataFrame:
    """:func:`seeded_facts` from whole feeds."""
    changes = feed_after_seed(vm_changes, vm_seed).filter(F.col("op") != "INSERT")
    return seeded_facts(vm_seed, changes, feed_after_seed(vm_names, vm_seed), prefix)


def seeded_state(vm_seed: DataFrame, vm_changes: DataFrame, vm_names: DataFrame, prefix: str = au.SITE_PREFIX,
                 facts: DataFrame | None = None) -> DataFrame:
    """Current inventory of the seeded VMs alone, from their seed rows on.

    ``facts`` may pass in :func:`facts_after_seed` of the same tables, already computed.
    """
    facts = facts if facts is not None else facts_after_seed(vm_seed, vm_changes, vm_names, prefix)
    activation_last = F.col("activation_seq") > F.coalesce("last_ip_seq", F.lit(-1))
    return facts.select(
        *_VM, F.coalesce("first_name", "seed_name").alias("vm_name"),
        F.when(activation_last, F.col("activation_ip")).when(F.col("last_ip_seq").isNotNull(), F.col("last_ip"))
        .otherwise(F.col("seed_ip")).alias("ip_addr"),
        F.when(F.col("deleted"), F.lit("drop")).when(F.col("activation_seq").isNotNull(), F.lit("exist"))
        .otherwise(F.col("seed_status")).alias("status"), "create_time", "drop_time")


def seeded_inventory(vm_seed: DataFrame, vm_changes: DataFrame, vm_names: DataFrame,
                     prefix: str = au.SITE_PREFIX) -> DataFrame:
    """Current inventory of all VMs: seeded ones from their seed rows on, the others from their inserts."""
    seeded = seeded_state(vm_seed, vm_changes, vm_names, prefix)
    inserted = au.vm_state(vm_changes, vm_names, prefix)
    return inserted.join(_seeds(vm_seed).select(*_VM), _VM, "left_anti").select(*seeded.columns).unionByName(seeded)


def seeded_audit_log(vm_seed: DataFrame, vm_changes: DataFrame, disk_changes: DataFrame, vm_names: DataFrame,
                     disk_backing: DataFrame, prefix: str = au.SITE_PREFIX, copies: bool = True,
                     facts: DataFrame | None = None) -> DataFrame:
    """The audit log of the seeded VMs, in the columns of :func:`fleetlens.operators.audit.audit_log`.

    Every logged IP change rewrites the IP of the VM's earlier rows. Otherwise a
    row keeps the IP its VM had when the row was written. ``facts`` may pass in
    :func:`facts_after_seed` of the same tables, already computed.
    """
    changes = feed_after_seed(vm_changes, vm_seed).filter(F.col("op") != "INSERT")
    facts = facts if facts is not None else facts_after_seed(vm_seed, vm_changes, vm_names, prefix)
    rows = au.written_rows(changes, feed_after_seed(disk_changes, vm_seed), disk_backing, copies)
    hardware = F.col("hd_type").isin([name for name, _, _ in au.HARDWARE]) & (F.col("op_type") == 1)
    unnamed = (F.col("seed_name") == au.NO_NAME) & (
        F.col("first_name_seq").isNull() | (F.col("seq") < F.col("first_name_seq")))
    settled = (rows.filter(hardware).join(facts, _VM).filter(unnamed).groupBy(*_VM, "hd_type")
               .agg(F.max("seq").alias("settle_seq"), F.max_by("new_value", "seq").alias("settle_value")))
    joined = rows.join(facts, _VM).join(settled, _VM + ["hd_type"], "left")
    named = F.col("first_name").isNotNull() & ((F.col("first_name_seq") < F.col("seq")) | (F.col("op_type") == 2))
    moved, active = au.ip_fact_id(F.col("last_ip_seq")), au.ip_fact_id(F.col("activation_seq"))
    row_id = F.col("row_id")
    written_ip = (F.when((active < row_id) & (active > F.coalesce(moved, F.lit(-1))), F.col("activation_ip"))
                  .when(moved < row_id, F.col("last_ip")).otherwise(F.col("seed_ip")))
    ip = (F.when(F.col("hd_type") == "ip", F.col("own_ip")).when(moved > row_id, F.col("last_ip"))
          .otherwise(F.coalesce(written_ip, F.lit(au.NO_IP))))
    return joined.select(
        row_id.alias("id"), *_VM, F.when(named, F.col("first_name")).otherwise(F.col("seed_name")).alias("vm_name"),
        ip.alias("ip_addr"), "op_type", "hd_type", "old_value",
        F.when(hardware & (F.col("settle_seq") > F.col("seq")), F.col("settle_value"))
        .otherwise(F.col("new_value")).alias("new_value"),
        "event_time", "comment", "vdevice_id", "update_key", "lun_uuid")
