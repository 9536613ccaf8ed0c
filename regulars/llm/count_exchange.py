"""Exact distributed n-gram counts for a model too large to fit on one machine.

Each block sends the hashes of its distinct n-grams, with its local training counts, to the shards
that own them. Each shard sums the counts it receives and responds with the totals. The number of
blocks and shards grows with the corpus, but their size does not.

An all-to-all exchange between blocks and shards would need a quadratic number of messages. Instead,
each sender writes to a bounded number of relays, each covering a range of shards. A relay merges
its senders' requests, forwards them, and scatters the responses back. This keeps messages large
and limits skew: even the most frequent n-gram reaches a task only once per sender.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from regulars.llm.batches import offsets
from regulars.llm.ngrams import (
    TokenBlock,
    NgramCounts,
    compress_ints,
    compress_keys,
    unpack,
    unpack_keys,
)

_REQUEST_SCHEMA = "sender long, n long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, n long, shard long, counts binary"
_TOTALS_SCHEMA = "n long, keys binary, counts binary, occurrences long, kinds long"
_RECEIVER_KEYS = ("n", "shard", "lane")
# Sentinel sender id for counts saved by a previous job, which need no response.
_SAVED_SENDER_ID = -1


@dataclass(frozen=True)
class ShardRouter:
    """Routes n-grams to ``shards`` equal hash ranges, in at most ``fan_out`` messages per sender."""

    shards: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be 2 or more, not {self.fan_out}")

    def spans(self) -> list[int]:
        """Return the number of shards per receiver at each hop. The last hop reaches the shards."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.shards)
        branches = next(
            branches for branches in count(1) if branches**hops >= self.shards
        )
        return [branches**remaining_hops for remaining_hops in reversed(range(hops))]

    def requests(self, sender: int, n: int, ngrams: NgramCounts, span: int) -> pa.Table:
        """Split sorted n-grams into one request per span of shards, addressed to its first shard."""
        if not len(ngrams.keys):
            return pa.table({})
        shard_width = (2**64 - 1) // self.shards + 1
        first_shard, last_shard = (
            int(key) // shard_width for key in ngrams.keys[[0, -1]]
        )
        shards = range(first_shard - first_shard % span, last_shard + 1, span)
        starts = np.searchsorted(
            ngrams.keys, np.array([shard * shard_width for shard in shards], np.uint64)
        )
        rows = []
        for shard, (start, end) in zip(
            shards, pairwise([*starts, len(ngrams.keys)]), strict=True
        ):
            if start < end:
                keys = compress_keys(ngrams.keys[start:end])
                counts = compress_ints(ngrams.counts[start:end])
                rows.append(
                    dict(sender=sender, n=n, shard=shard, keys=keys, counts=counts)
                )
        return pa.Table.from_pylist(rows)


class CountExchange:
    """Counts n-grams of the given ``lengths``, adding to any ``saved`` :meth:`totals`."""

    def __init__(
        self,
        blocks: DataFrame,
        lengths: range,
        router: ShardRouter,
        saved: DataFrame | None = None,
    ) -> None:
        def group_by_receiver(requests: DataFrame, span: int) -> GroupedData:
            # A span has as many relays as shards, so each receives about one block of data.
            salted_df = requests.withColumn("lane", F.pmod(F.xxhash64("sender"), span))
            return salted_df.repartition(
                router.shards * len(lengths), *_RECEIVER_KEYS
            ).groupBy(*_RECEIVER_KEYS)

        requests = _build_block_requests(blocks, lengths, router)
        self._relays = {}
        for span, next_span in pairwise(router.spans()):
            self._relays[span] = group_by_receiver(requests, span)
            requests = _build_relay_requests(self._relays[span], router, next_span)
        if saved is not None:
            requests = requests.union(
                _build_saved_requests(saved.filter(saved.n.isin(*lengths)), router)
            )
        self._shards = group_by_receiver(requests, 1)

    def totals(self) -> DataFrame:
        """Return packed counts, total ``occurrences`` and distinct ``kinds`` per ``n`` and shard."""
        return self._shards.applyInArrow(_aggregate_totals, _TOTALS_SCHEMA)

    def answers(self) -> DataFrame:
        """Return the responses for each ``block``, to be decoded by :func:`counts_from_responses`."""
        responses = self._shards.applyInArrow(_build_shard_responses, _RESPONSE_SCHEMA)
        for span, relays in reversed(self._relays.items()):
            keyed_responses = responses.withColumn(
                "first_shard", F.expr(f"shard - shard % {span}")
            )
            cogrouped = relays.cogroup(
                keyed_responses.groupBy("n", "first_shard", "sender")
            )
            responses = cogrouped.applyInArrow(_answer_as_relay, _RESPONSE_SCHEMA)
        return responses.withColumnRenamed("sender", "block")


def counts_from_responses(block: TokenBlock, answers: pa.Table, n: int) -> NgramCounts:
    """Decode a block's corpus-wide n-gram counts from its rows of :meth:`CountExchange.answers`."""
    keys = block.own_keys(n)
    return NgramCounts(
        keys,
        _align_response_counts(answers.filter(pc.equal(answers["n"], n)), len(keys)),
    )


def _build_block_requests(
    blocks: DataFrame, lengths: range, router: ShardRouter
) -> DataFrame:
    span = router.spans()[0]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = TokenBlock.read(batch, row_index)
                for n in lengths:
                    yield from router.requests(
                        block_id, n, block.own_counts(n), span
                    ).to_batches()

    return blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _build_relay_requests(
    relays: GroupedData, router: ShardRouter, span: int
) -> DataFrame:
    def build_requests(
        receiver_key: tuple[pa.Scalar, ...], requests: pa.Table
    ) -> pa.Table:
        n, _, lane = (part.as_py() for part in receiver_key)
        return router.requests(lane, n, _merge(requests)[0], span)

    return relays.applyInArrow(build_requests, _REQUEST_SCHEMA)


def _build_saved_requests(saved: DataFrame, router: ShardRouter) -> DataFrame:
    """Route saved counts without relays, since each row's hash range covers only a few shards."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, keys, counts in zip(*batch.columns, strict=True):
                saved_counts = NgramCounts(unpack_keys(keys), unpack(counts))
                yield from router.requests(
                    _SAVED_SENDER_ID, n.as_py(), saved_counts, 1
                ).to_batches()

    return saved.select("n", "keys", "counts").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )


def _merge(requests: pa.Table) -> tuple[NgramCounts, list[np.ndarray]]:
    """Sum counts by n-gram and return the totals with each request's indices into them."""
    keys = list(map(unpack_keys, requests["keys"]))
    bounds = offsets(list(map(len, keys)))
    keys = np.concatenate(keys)
    keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(list(map(unpack, requests["counts"]))))
    return NgramCounts(keys, totals.astype(np.int64)), np.split(inverse, bounds[1:-1])


def _aggregate_totals(requests: pa.Table) -> pa.Table:
    merged = _merge(requests)[0]
    nonzero = merged.counts > 0
    return pa.table(
        {
            "n": requests["n"][:1],
            "keys": [compress_keys(merged.keys[nonzero])],
            "counts": [compress_ints(merged.counts[nonzero])],
            "occurrences": [merged.counts.sum()],
            "kinds": [nonzero.sum()],
        }
    )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    merged, key_indices = _merge(requests)
    responses = _scatter_totals(requests, merged.counts, key_indices)
    return responses.filter(pc.not_equal(responses["sender"], _SAVED_SENDER_ID))


def _answer_as_relay(requests: pa.Table, answers: pa.Table) -> pa.Table:
    merged, key_indices = _merge(requests)
    return _scatter_totals(
        requests, _align_response_counts(answers, len(merged.keys)), key_indices
    )


def _scatter_totals(
    requests: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    counts = pa.array([compress_ints(totals[indices]) for indices in key_indices])
    return requests.select(["sender", "n", "shard"]).append_column("counts", counts)


def _align_response_counts(answers: pa.Table, num_keys: int) -> np.ndarray:
    """Concatenate one sender's response counts in shard order, which matches its sorted n-grams."""
    shard_counts = map(unpack, answers.sort_by("shard")["counts"])
    counts = np.concatenate([np.zeros(0, np.int64), *shard_counts])
    if len(counts) != num_keys:
        raise RuntimeError(
            f"{num_keys} n-grams were answered with {len(counts)} counts, so the documents changed"
            " between two readings; pass them as a stored table"
        )
    return counts
