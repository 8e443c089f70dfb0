"""Aggregate values by key across all blocks of a corpus without creating a Spark row per key.

Each block sends its distinct keys, sorted and packed, to range-partitioned shards and receives the aggregates
in the same order. A key is sent only once per block, regardless of its frequency.

If every block wrote to every shard, the message count would grow quadratically with corpus size. Each sender's
fan-out is therefore bounded, and intermediate relays are added when the shard count exceeds it. A relay merges
messages from several senders for one key range and splits it into narrower ranges. Replies follow the reverse route.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.arrays import run_starts
from ledgercast.llm.varints import pack, unpack

REQUEST_SCHEMA = "receiver long, sender long, keys binary, values binary"
_REPLY_SCHEMA = "asker long, part long, totals binary"


@dataclass(frozen=True)
class RoutingSettings:
    """Limits on keys per shard or relay and on receivers per sender. Neither affects the results."""

    keys_per_shard: int = 2**22
    fan_out: int = 2**14

    def hops(self, spark: SparkSession, keys: int) -> tuple[int, ...]:
        """Return the number of leading key bits used for routing at each hop."""
        num_shards = max(
            keys / self.keys_per_shard, spark.sparkContext.defaultParallelism, 2
        )
        shard_bits = math.ceil(math.log2(num_shards))
        num_hops = math.ceil(shard_bits / int(math.log2(self.fan_out)))
        return tuple(
            math.ceil(shard_bits * hop / num_hops) for hop in range(1, num_hops + 1)
        )


class KeyGroups:
    """A group-by over an array of keys. ``distinct`` holds the unique keys in ascending order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        self._firsts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
        self.distinct = sorted_keys[self._firsts]

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values``, one per input key, into one value per distinct key."""
        return combine.reduceat(values[self._order], self._firsts)

    def spread(self, totals: np.ndarray) -> np.ndarray:
        """Expand ``totals``, one row per distinct key, to one row per input key."""
        group_ids = np.empty(len(self._order), np.int32)
        group_ids[self._order] = np.repeat(
            np.arange(len(totals)), np.diff(self._firsts, append=len(group_ids))
        )
        return totals.take(group_ids, axis=0)


@dataclass(frozen=True)
class KeyExchange:
    """Routes keys to shards for aggregation.

    Keys must be uniformly distributed over ``key_bits`` bits (at most 63), with one value per ufunc in ``combine``.
    """

    key_bits: int
    hops: Sequence[int]
    combine: Sequence[np.ufunc] = ()

    def ask(
        self, block_id: int, keys: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        """Build a block's ``REQUEST_SCHEMA`` rows inside a task. ``keys`` must be distinct and in ascending order."""
        return self._send(
            0, block_id, xxhash.xxh32_intdigest(str(block_id).encode()), keys, values
        )

    def replies(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return the replies to all requests, with the requesting block in the ``asker`` column."""
        by_receiver = requests.groupBy("receiver")
        if hop == len(self.hops) - 1:
            return by_receiver.applyInArrow(
                lambda messages: self._reply(messages), _REPLY_SCHEMA
            )
        downstream = self.replies(self._relayed(requests, hop), hop + 1).groupBy(
            "asker"
        )
        return by_receiver.cogroup(downstream).applyInArrow(
            lambda messages, replies: self._reply(messages, replies), _REPLY_SCHEMA
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Decode all replies to a block into one row of aggregates per requested key. Runs inside a task."""
        return unpack(replies.sort_by("part")["totals"].combine_chunks())[0].reshape(
            -1, len(self.combine)
        )

    def count_keys(self, requests: DataFrame) -> int:
        """Count the distinct keys across all requests."""
        for hop in range(len(self.hops) - 1):
            requests = self._relayed(requests, hop)
        counts = requests.groupBy("receiver").applyInArrow(
            lambda messages: pa.table({"keys": [len(_open(messages)[0].distinct)]}),
            "keys long",
        )
        return counts.agg(F.sum("keys")).first()[0] or 0

    def _relayed(self, requests: DataFrame, hop: int) -> DataFrame:
        def merge_and_forward(messages: pa.Table) -> pa.Table:
            relay_id, (groups, _) = messages["receiver"][0].as_py(), _open(messages)
            return pa.table(
                self._send(
                    hop + 1,
                    relay_id,
                    relay_id,
                    groups.distinct,
                    self._combined(messages, groups),
                )
            )

        return requests.groupBy("receiver").applyInArrow(
            merge_and_forward, REQUEST_SCHEMA
        )

    def _send(
        self,
        hop: int,
        sender: int,
        salt: int,
        keys: np.ndarray,
        values: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        """Build one message per non-empty key range. A wide range has several receivers, and ``salt`` selects one."""
        range_ids = keys >> max(self.key_bits - self.hops[hop], 0)
        salt_bits = self.hops[-1] - self.hops[hop]
        range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        sizes = np.diff(range_starts, append=len(keys))
        deltas = np.diff(keys, prepend=0)
        deltas[range_starts] = keys[range_starts]
        return pa.record_batch(
            {
                "receiver": range_ids[range_starts] << salt_bits | salt % 2**salt_bits,
                "sender": np.full(len(range_starts), sender),
                "keys": pack(deltas, sizes),
                "values": pack(
                    np.array(values, np.int64).T.ravel(), sizes * len(values)
                ),
            }
        )

    def _combined(self, messages: pa.Table, groups: KeyGroups) -> list[np.ndarray]:
        values = unpack(messages["values"].combine_chunks())[0]
        num_columns = len(self.combine)
        return [
            groups.reduce(combine, values[column::num_columns])
            for column, combine in enumerate(self.combine)
        ]

    def _reply(self, messages: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        """Reply to each message. A shard computes the aggregates; a relay reads them from downstream ``replies``."""
        groups, sizes = _open(messages)
        totals = (
            np.column_stack(self._combined(messages, groups))
            if replies is None
            else self.totals(replies)
        )
        packed = pack(groups.spread(totals).ravel(), sizes * len(self.combine))
        return pa.table(
            {
                "asker": messages["sender"],
                "part": messages["receiver"],
                "totals": packed,
            }
        )


def _open(messages: pa.Table) -> tuple[KeyGroups, np.ndarray]:
    """Decode and group the messages' concatenated keys, and return them with the key count of each message."""
    deltas, sizes = unpack(messages["keys"].combine_chunks())
    # The prefix sums may overflow and wrap around, but their differences remain exact.
    prefix_sums = np.r_[0, np.cumsum(deltas)]
    return (
        KeyGroups(prefix_sums[1:] - np.repeat(prefix_sums[run_starts(sizes)], sizes)),
        sizes,
    )
