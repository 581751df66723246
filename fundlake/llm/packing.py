"""Packing documents into fixed-length training sequences with balanced attention cost.

With document-level attention masking, a sequence of one long document costs more than a sequence
of many short ones, and the slowest sequence determines the duration of a training step.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import batches
from fundlake.llm.dealing import assign_hash_groups, expand_sorted_group
from fundlake.llm.subwords import SubwordEncoder

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, cost double"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of ``n`` tokens: ``linear * n + quadratic * n**2``.

    The default ratio corresponds to causal attention in a transformer with hidden size 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, n_tokens: int) -> float:
        """Return the cost of a piece of ``n_tokens`` tokens."""
        return self.linear * n_tokens + self.quadratic * n_tokens**2


class Placement(NamedTuple):
    """A document's token span (``start``, ``length``) and its target sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``, the
    ``offset`` in that sequence, and the piece's ``cost``. Every token is in exactly one piece.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes sources
    and bounds task memory. Total padding per pool is less than one sequence. The result does not
    depend on input partitioning, so a retried task produces the same pieces.

    A null or empty text encodes to just ``eos_id``. Duplicate rows and null ids are packed normally
    and also distributed across pools; ties are broken by id, then text. Empty input returns no
    rows. Other columns are ignored.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), batches.sanitize_text().alias("text")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_pools = math.ceil(n_bytes / pool_bytes)
    broadcast_encoder = batches.broadcast_with_class(
        docs.sparkSession, SubwordEncoder(tokenizer_path)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = expand_sorted_group(pool, "doc_id", "text")
        ids, offsets = broadcast_encoder.value.encode(pool["text"].combine_chunks())
        ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        placements = Placement(
            *np.array(list(place_documents(doc_lengths, capacity, cost_model))).T
        )
        starts = (
            batches.prefix_sums(doc_lengths)[placements.document] + placements.start
        )
        columns = {
            "doc_id": pool["doc_id"].take(placements.document),
            "start": placements.start,
            "length": placements.length,
            "ids": [
                ids[start : start + length].tobytes()
                for start, length in zip(starts, placements.length)
            ],
            "doc_tokens": doc_lengths[placements.document],
            "sequence_id": placements.sequence * n_pools + pool["pool"][0].as_py(),
            "offset": placements.offset,
            "cost": cost_model.of(placements.length.astype(np.float64)),
        }
        return pa.table(columns)

    return (
        assign_hash_groups(docs, "pool", n_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )


def place_documents(
    doc_lengths: np.ndarray, capacity: int, cost_model: AttentionCost
) -> Iterator[Placement]:
    """Greedily pack documents, longest first, into the minimum number of sequences.

    Each document goes to the lowest-cost sequence with enough free space. If none has enough, the
    document is split to fill the emptiest sequence, and the remainder is requeued by length.
    """
    free_space = np.full(math.ceil(doc_lengths.sum() / capacity), capacity)
    costs = np.zeros(len(free_space))
    heap = [(-size, doc_idx, 0) for doc_idx, size in enumerate(doc_lengths.tolist())]
    heapq.heapify(heap)
    while heap:
        neg_size, doc_idx, start = heapq.heappop(heap)
        size = -neg_size
        length = min(size, int(free_space.max()))
        seq_idx = int(np.where(free_space >= length, costs, np.inf).argmin())
        yield Placement(
            doc_idx, start, length, seq_idx, capacity - int(free_space[seq_idx])
        )
        free_space[seq_idx] -= length
        costs[seq_idx] += cost_model.of(length)
        if length < size:
            heapq.heappush(heap, (length - size, doc_idx, start + length))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build one data loader row per sequence: padded ``ids``, piece ``lengths`` and ``cost``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    packed_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.rpad(packed_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
    )
