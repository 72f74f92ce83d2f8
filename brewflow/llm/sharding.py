"""Sharding with fixed virtual slots, using only built-in DataFrame functions.

Each record's id and text hash to a stable *slot*, one of a few thousand. A small map assigns slots to shards. To
rebalance shard sizes or change the shard count, the map is updated and saved as a new version; only records in
reassigned slots move to a different shard.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewflow.storage import CommitFolder, SharedPath

# Size of a record's id, counted in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Capped because one row per slot is collected to the driver, and the map is embedded in the query as a literal.
MAX_SLOTS = 2**18


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    shard_of_slot: list[int]


class SlotMapStore:
    """A versioned slot map stored in a folder. Versions start at 0, are committed atomically and are immutable."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = 4_096):
        if not 0 < slots <= MAX_SLOTS:
            raise ValueError(f"slots must lie between 1 and {MAX_SLOTS}")
        self._spark = spark
        self._versions = CommitFolder(spark, folder)
        self._first_slots = slots

    def read(self, version: int = -1) -> SlotMap | None:
        """Return the given version (the latest by default), or None if the store is empty."""
        if not (commits := self._versions.commits()):
            return None
        return SlotMap(
            **SharedPath(self._spark, f"{commits[version].path}/map.json").read_json()
        )

    def rebalance(
        self, docs: DataFrame, shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Update the latest map to balance ``docs`` by size across ``shards`` shards, and commit it if it changed.

        Slots move only while the gap between the largest and smallest shards exceeds ``tolerance`` times the mean size,
        and only if the move narrows it. The slot count is fixed by the first version.
        """
        latest = self.read()
        assignments = latest.shard_of_slot if latest else [None] * self._first_slots
        if not 0 < shards <= len(assignments):
            raise ValueError("shards must lie between 1 and the number of slots")
        rebalanced = _balance_shards(
            assignments,
            _slot_totals(docs, len(assignments), record_size()),
            shards,
            tolerance,
        )
        if latest and (latest.shards, latest.shard_of_slot) == (shards, rebalanced):
            return latest
        version = latest.version + 1 if latest else 0
        with self._versions.draft() as staging_dir:
            SharedPath(self._spark, f"{staging_dir}/map.json").write_new_json(
                vars(SlotMap(version, shards, rebalanced))
            )
            self._versions.commit(staging_dir, label=f"version-{version}")
        return self.read(version)


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the per-record overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def text_checksum() -> Column:
    """Return the unsigned CRC-32 of the UTF-8 bytes of ``text``, or 0 for null."""
    return F.zeroifnull(F.crc32(F.col("text").cast("string").cast("binary")))


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 in each shard) and ``map_version``.

    Records in a shard are ordered by slot, then by ``doc_id``. Row numbers are computed per slot, so no task sorts a
    whole shard. Id and text are hashed together, so neither duplicate texts nor a shared id (including null) cause
    skew on their own.

    Rows with the same id and text share a slot but get distinct positions. Null and empty texts count only the
    overhead toward ``size``, and long texts are never split. Other columns pass through unless an output column
    overwrites them. Empty input produces empty output.
    """
    n_slots = len(slot_map.shard_of_slot)
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, n_rows in zip(
        slot_map.shard_of_slot, _slot_totals(docs, n_slots, F.lit(1))
    ):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows

    slot = F.col("virtual_slot")
    slot_window = Window.partitionBy(slot).orderBy("doc_id", text_checksum())
    return docs.withColumns(
        {"size": record_size(), "virtual_slot": _virtual_slot(n_slots)}
    ).withColumns(
        {
            "shard": _literal_array(slot_map.shard_of_slot, "int")[slot],
            "position": _literal_array(slot_offsets, "long")[slot]
            + F.row_number().over(slot_window)
            - 1,
            "map_version": F.lit(slot_map.version),
        }
    )


def write_shards(
    sharded_df: DataFrame, folder: str, position: str = "position"
) -> None:
    """Write records to a new folder, partitioned as ``shard=N``. Within a shard, file name order is position order."""
    sorted_df = sharded_df.repartitionByRange("shard", position).sortWithinPartitions(
        "shard", position
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _virtual_slot(n_slots: int) -> Column:
    return F.pmod(
        F.xxhash64(F.col("doc_id").cast("long"), text_checksum()), F.lit(n_slots)
    ).cast("int")


def _literal_array(values: Sequence[int], element_type: str) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _slot_totals(docs: DataFrame, n_slots: int, value_col: Column) -> list[int]:
    totals = dict(docs.groupBy(_virtual_slot(n_slots)).agg(F.sum(value_col)).collect())
    return [totals.get(slot, 0) for slot in range(n_slots)]


def _balance_shards(
    assignments: Sequence[int | None],
    sizes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Place unassigned slots on the least-loaded shards, largest first, then move slots to even out the load."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads, unassigned = [0] * n_shards, []
    for size, slot in sorted(zip(sizes, range(len(sizes)))):
        shard = assignments[slot]
        if shard is not None and shard < n_shards:
            shard_slots[shard].append((size, slot))
            loads[shard] += size
        elif size:
            unassigned.append((size, slot))
        else:
            # Assign empty slots round-robin to spread future records across shards.
            shard_slots[slot % n_shards].append((size, slot))

    load_heap = sorted(zip(loads, range(n_shards)))
    for size, slot in reversed(unassigned):
        shard = load_heap[0][1]
        insort(shard_slots[shard], (size, slot))
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))

    source_shards = set(range(n_shards))
    allowed_gap = tolerance * sum(loads) / n_shards
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        if (gap := loads[source] - loads[target]) <= allowed_gap:
            break
        # The best slot to move is the one whose size is closest to half the gap.
        index = bisect_left(shard_slots[source], (gap / 2,))
        if candidates := [
            entry
            for entry in shard_slots[source][max(index - 1, 0) : index + 1]
            if 0 < entry[0] < gap
        ]:
            entry = min(candidates, key=lambda candidate: abs(2 * candidate[0] - gap))
            shard_slots[source].remove(entry)
            insort(shard_slots[target], entry)
            loads[source], loads[target] = (
                loads[source] - entry[0],
                loads[target] + entry[0],
            )
        else:
            source_shards.remove(source)
    return [
        shard
        for _, shard in sorted(
            (slot, shard) for shard in range(n_shards) for _, slot in shard_slots[shard]
        )
    ]
