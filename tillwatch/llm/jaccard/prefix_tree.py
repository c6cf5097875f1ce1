"""Join a block of ordered probe sets against a prefix tree of stored sets.

All probes traverse the tree together. The overlap with a shared prefix is computed once and reused for every set
below it. A probe is pruned from a subtree as soon as its remaining weight, or that of the longest set in the
subtree, is too small to meet the threshold.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tillwatch.llm.common.kernels import list_offsets
from tillwatch.llm.jaccard.bounds import JaccardThreshold

# Maximum symbols per edge. Longer edges are split so that probes can be pruned after each segment.
EDGE_SYMBOLS = 256


@dataclass(slots=True)
class Node:
    """A prefix tree node, holding its incoming edge and its subtree.

    ``smallest`` is the minimum set size in the subtree, and ``longest`` is the maximum weight that any of those sets
    has remaining after this edge. ``sets`` holds the row indices of the sets that end at this node.
    """

    symbols: np.ndarray
    weights: np.ndarray
    smallest: int
    longest: int
    sets: list[int] = field(default_factory=list)
    children: dict[int, "Node"] = field(default_factory=dict)

    def insert(
        self, row: int, size: int, symbols: np.ndarray, weights: np.ndarray
    ) -> None:
        """Insert a set into this node's subtree."""
        node, remaining_weight = self, int(weights.sum())
        while len(symbols):
            if symbols[0] not in node.children:
                node.children[symbols[0]] = Node(
                    symbols[:EDGE_SYMBOLS], weights[:EDGE_SYMBOLS], size, 0
                )
            node = node.children[symbols[0]]
            is_equal = node.symbols[: len(symbols)] == symbols[: len(node.symbols)]
            prefix_len = len(is_equal) if is_equal.all() else int(is_equal.argmin())
            if prefix_len < len(node.symbols):
                node._split(prefix_len)
            remaining_weight -= int(node.weights.sum())
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, remaining_weight
            )
            symbols = symbols[prefix_len:]
            weights = weights[prefix_len:]
        node.sets.append(row)

    def _split(self, index: int) -> None:
        child = Node(
            self.symbols[index:],
            self.weights[index:],
            self.smallest,
            self.longest,
            self.sets,
            self.children,
        )
        self.symbols, self.weights = self.symbols[:index], self.weights[:index]
        self.longest += int(child.weights.sum())
        self.sets, self.children = [], {child.symbols[0]: child}


class ProbeBlock:
    """A block of probe sets, indexed for vectorised comparison against a tree edge.

    Symbols are encoded as indices into ``alphabet``, the tree's sorted symbols; other symbols cannot overlap.
    A probe's *anchors* are the symbols in its prefix whose join key (in ``homes``) equals the block's ``key``.
    """

    def __init__(self, sets: pa.RecordBatch, alphabet: np.ndarray):
        self.ids = sets["id"].to_numpy()
        self.sizes = sets["size"].to_numpy()
        symbols = sets["symbols"].flatten().to_numpy()
        offsets = list_offsets(sets["symbols"])
        rows = np.repeat(np.arange(len(sets)), np.diff(offsets))
        is_anchor = (
            np.arange(len(rows)) - offsets[rows]
            < np.diff(list_offsets(sets["homes"]))[rows]
        )
        is_anchor[is_anchor] = (
            sets["homes"].flatten().to_numpy() == sets["key"][0].as_py()
        )

        symbol_indices = np.searchsorted(alphabet, symbols)
        in_alphabet = alphabet.take(symbol_indices, mode="clip") == symbols
        rows = rows[in_alphabet]
        symbol_indices = symbol_indices[in_alphabet]
        self._holders = np.zeros((len(alphabet), (len(sets) + 7) // 8), np.uint8)
        np.add.at(
            self._holders,
            (symbol_indices, rows // 8),
            (128 >> rows % 8).astype(np.uint8),
        )
        self._stride = len(alphabet)
        self._entries = rows * self._stride + symbol_indices
        self._are_anchors = is_anchor[in_alphabet]
        self._weight_before = np.append(
            0, np.cumsum(sets["weights"].flatten().to_numpy()[in_alphabet])
        )
        self._weight_through = self._weight_before[
            np.searchsorted(rows, np.arange(len(sets)), "right")
        ]

    def holding(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a membership matrix with a row per symbol and a column per probe in ``rows``."""
        return np.unpackbits(self._holders[symbols], axis=1).take(rows, axis=1)

    def weight_after(self, symbol: int, rows: np.ndarray) -> np.ndarray:
        """Return each probe's remaining weight after ``symbol`` in the global order."""
        suffix_starts = self._entries.searchsorted(
            rows * self._stride + symbol, "right"
        )
        return self._weight_through[rows] - self._weight_before[suffix_starts]

    def are_anchors(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return whether each symbol is an anchor of the corresponding probe, which must contain that symbol."""
        return self._are_anchors[
            self._entries.searchsorted(rows * self._stride + symbols)
        ]


def find_linked_pairs(
    stored: pa.RecordBatch, probes: pa.RecordBatch, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a boolean adjacency matrix with a row per set in ``stored`` and a column per set in ``probes``.

    To avoid duplicate pairs across the job, a pair is reported only if the probe is the larger by (size, id) and
    the join key of their first common symbol is this tile's key.
    """
    ids = stored["id"].to_numpy()
    sizes = stored["size"].to_numpy()
    alphabet, symbols = np.unique(
        stored["symbols"].flatten().to_numpy(), return_inverse=True
    )
    weights = stored["weights"].flatten().to_numpy()
    offsets = list_offsets(stored["symbols"]).tolist()
    root = Node(symbols[:0], weights[:0], 0, 0)
    for row, size in enumerate(sizes.tolist()):
        root.insert(
            row,
            size,
            symbols[offsets[row] : offsets[row + 1]],
            weights[offsets[row] : offsets[row + 1]],
        )

    probe_block = ProbeBlock(probes, alphabet)
    adjacency = np.zeros((len(stored), len(probes)), bool)
    stack = [
        (child, np.arange(len(probes)), np.zeros(len(probes), np.int64))
        for child in root.children.values()
    ]
    while stack:
        node, rows, parent_overlap = stack.pop()
        membership = probe_block.holding(node.symbols, rows)
        overlap = parent_overlap + np.einsum("s,sp->p", node.weights, membership)
        max_overlap = overlap + np.minimum(
            probe_block.weight_after(node.symbols[-1], rows), node.longest
        )
        is_viable = max_overlap >= threshold.overlap(
            probe_block.sizes[rows], node.smallest
        )
        if not parent_overlap.all():
            first_hit = is_viable & (parent_overlap == 0) & (overlap > 0)
            is_viable[first_hit] = probe_block.are_anchors(
                node.symbols[membership[:, first_hit].argmax(axis=0)], rows[first_hit]
            )
        rows, overlap = rows[is_viable], overlap[is_viable]
        if len(rows):
            for row in node.sets:
                adjacency[row, rows] = overlap >= threshold.overlap(
                    probe_block.sizes[rows], sizes[row]
                )
            stack.extend((child, rows, overlap) for child in node.children.values())

    same_size = sizes[:, None] == probe_block.sizes
    return adjacency & np.where(
        same_size, ids[:, None] < probe_block.ids, sizes[:, None] < probe_block.sizes
    )
