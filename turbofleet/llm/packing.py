"""Packing token sequences into windows of one size with little padding.

Whole windows are cut from long documents first.  What is left of each is
dealt to near-equal windows by Karmarkar-Karp multiway differencing: every
piece starts as a partition of its own, filling one window; the two partial
partitions with the largest imbalance are merged again and again, the fullest
window of one with the emptiest of the other, until one is left.  If a window
then exceeds the capacity, the same is done with more windows.

Each task packs its documents in groups, in the order in which it reads them,
so nothing is shuffled and memory is bounded by the group.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.word_pieces import read_definition, text_ids, word_ids

#: Pieces balanced against each other at a time.
GROUP_PIECES = 2048


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing over ``windows`` windows."""
    order = count()
    merges: list[tuple[int, int, np.ndarray]] = []
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, next(order), ~i, sums))  # ~i: the piece i itself; other numbers: a merge
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, left, a = heapq.heappop(heap)
        _, _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size] - sums[by_size[-1]]
        merges.append((left, right, by_size))
        heapq.heappush(heap, (-int(sums[0]), next(order), len(merges) - 1, sums))
    window = np.zeros(len(sizes), np.int64)
    places = {heap[0][2]: np.arange(windows)} if heap else {}
    for k in range(len(merges) - 1, -1, -1):
        left, right, by_size = merges[k]
        slots = np.empty(windows, np.int64)
        slots[by_size] = places.pop(k)
        places[left], places[right] = slots, slots[::-1]
    for leaf, slots in places.items():
        window[~leaf] = slots[0]
    return window


def fitting_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as it takes that none exceeds ``capacity``.

    A window holds at most k pieces that are larger than a (k + 1)-th of it, which
    tells how many it takes at least.  If that is too few, the next number leaves
    as much room as the fullest window lacked; then the least number that fits is
    searched from there down.
    """
    total = int(sizes.sum())
    too_few = max(1, -(-total // capacity), *(-(-int((sizes * (k + 1) > capacity).sum()) // k) for k in range(1, 9))) - 1
    windows, up, down, best = too_few + 1, 1, 1, None
    while best is None or windows > too_few:
        found = balanced_windows(sizes, windows)
        fullest = int(np.bincount(found, sizes, windows).max())
        if fullest > capacity:
            too_few = windows
            if best is None:
                room = capacity - (fullest - total / windows)
                windows, up = max(windows + up, int(np.ceil(total / room)) if room > capacity / 2 else 0), up * 2
                continue
        else:
            best, fitting = found, windows
        windows, down = max((too_few + fitting) // 2, fitting - down), down * 2
    return best


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' token ids packed into sequences of ``capacity``: one row per piece.

    Columns: id, start (the document's ids before the piece), ids (array<int>),
    doc_tokens, sequence_id, offset (in the sequence, without gaps from 0).
    Each document ends with ``end_id``, so a null or empty text is one token
    long.  Only documents longer than a sequence are cut.  Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def packed(group: list, first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(piece[2]) // 4 for piece in group])
        window = fitting_windows(sizes, capacity)
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(sizes[order])
        begins = ends - sizes[order]
        firsts = np.searchsorted(window[order], window[order])
        _, number = np.unique(window[order], return_inverse=True)
        return rows([group[i] for i in order], first + number, begins - begins[firsts]), first + int(number[-1]) + 1

    def rows(pieces: list, sequences, offsets) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<i4")
        ends = np.cumsum([0, *(len(p[2]) // 4 for p in pieces)]).astype(np.int32)
        return pa.record_batch(
            [
                pa.array([p[0] for p in pieces]),
                pa.array([p[1] for p in pieces], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                pa.array([p[3] for p in pieces], pa.int64()),
                pa.array(sequences, pa.int64()),
                pa.array(offsets, pa.int64()),
            ],
            ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def run(batches):
        words = word_ids(definition)
        sequence = TaskContext.get().partitionId() << 33
        group: list = []
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = text_ids(text.as_buffer().to_pybytes(), words) + end
                tokens = len(ids) // 4
                for at in range(0, tokens, capacity):
                    piece = (doc, at, ids[at * 4 : (at + capacity) * 4], tokens)
                    if at + capacity <= tokens:
                        yield rows([piece], [sequence], [0])
                        sequence += 1
                    else:
                        group.append(piece)
                if len(group) >= GROUP_PIECES:
                    out, sequence = packed(group, sequence)
                    group = []
                    yield out
        if group:
            yield packed(group, sequence)[0]

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    out = texts.mapInArrow(run, f"id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)
