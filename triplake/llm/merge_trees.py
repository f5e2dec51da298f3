"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Leaf i stores `rank * width + i` for the pair of active tokens starting at byte i, and each internal
node stores the minimum of its children. The root is therefore the leftmost lowest-rank pair. A
merge updates three leaves: those of the two merged tokens and that of the previous active token.
A piece of n bytes takes O(n log n) steps in the worst case.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from triplake.llm.batches import lengths_to_offsets, expand_run_indices

# Sentinel greater than any rank. Marks a pair that cannot merge or a position with no token.
_NO_RANK = (1 << 24) - 1
# Pieces shorter than one of these widths are merged in vectorized batches, one tree per piece.
_WIDTHS = (4, 8, 16, 32, 64, 128, 256)
_CELLS_PER_BATCH = 1 << 16


def build_pair_table(ranks: Mapping[bytes, int]) -> pd.Series:
    """Build a lookup table from each mergeable token pair to the rank of the merged token."""
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and ranks below {_NO_RANK}"
        )
    pairs = {
        ranks[token[:split]] << 24 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(list(pairs.values()), pd.Index(list(pairs), np.int64), np.int64)


class BpeEncoder:
    """Encodes text pieces as token ids, using `ranks` and the table from `build_pair_table`."""

    def __init__(self, ranks: Mapping[bytes, int], pair_table: pd.Series):
        self._ranks = ranks
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pair_table.index
        # Looking up a missing pair returns index -1, which selects the appended sentinel.
        self._pair_ranks = np.append(pair_table.to_numpy(), _NO_RANK)

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. A piece that is already a token is not split."""
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int64
        )
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        buckets = np.where(
            piece_ranks == _NO_RANK, np.searchsorted(_WIDTHS, lengths, "right"), -1
        )
        piece_ids = [np.flatnonzero(piece_ranks != _NO_RANK)]
        token_ids = [piece_ranks[piece_ranks != _NO_RANK]]
        for bucket, width in enumerate(_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            for batch in np.array_split(
                indices, len(indices) * width // _CELLS_PER_BATCH + 1
            ):
                content = b"".join([pieces[piece_id] for piece_id in batch.tolist()])
                tokens = self._merge_side_by_side(content, lengths[batch], width)
                token_positions = np.flatnonzero(tokens != _NO_RANK)
                piece_ids.append(batch[token_positions // width])
                token_ids.append(tokens[token_positions])
        for piece_id in np.flatnonzero(buckets == len(_WIDTHS)):
            token_ids.append(self.merge_alone(pieces[piece_id]))
            piece_ids.append(np.full(len(token_ids[-1]), piece_id))

        piece_ids = np.concatenate(piece_ids)
        ordered_ids = np.concatenate(token_ids).astype(np.int32)[
            np.argsort(piece_ids, kind="stable")
        ]
        offsets = lengths_to_offsets(np.bincount(piece_ids, minlength=len(pieces)))
        return pa.ListArray.from_arrays(offsets, ordered_ids)

    def merge_alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece of any length and return its token ids."""
        size, get_rank = len(piece), self._ranks.get
        width = 1 << size.bit_length()
        sentinel = _NO_RANK * width
        tree = [sentinel] * (2 * width)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def update(position: int, value: int) -> None:
            node = width + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        def get_pair_key(start: int) -> int:
            end = next_pos[next_pos[start]]
            return (
                get_rank(piece[start:end], _NO_RANK) * width + start
                if end <= size
                else sentinel
            )

        for start in range(size - 1):
            update(start, get_pair_key(start))
        while tree[1] < sentinel:
            start = tree[1] % width
            right_start = next_pos[start]
            next_pos[start] = next_pos[right_start]
            prev_pos[next_pos[start]] = start
            update(right_start, sentinel)
            update(start, get_pair_key(start))
            if start:
                update(prev_pos[start], get_pair_key(prev_pos[start]))

        token_ids, start = [], 0
        while start < size:
            token_ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return token_ids

    def _merge_side_by_side(
        self, content: bytes, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of pieces into `width` cells each, with tokens at their start positions.

        Each step applies one merge to every unfinished piece. The last cell of a piece is always
        empty, which prevents merges across piece boundaries.
        """
        piece_ids, positions = expand_run_indices(lengths)
        cells = np.arange(len(lengths) * width)
        tokens = np.full(len(cells), _NO_RANK)
        tokens[piece_ids * width + positions] = self._byte_ranks[
            np.frombuffer(content, np.uint8)
        ]
        next_pos = np.roll(cells, -1)
        prev_pos = np.roll(cells, 1)

        def get_pair_keys(starts: np.ndarray) -> np.ndarray:
            indices = self._pairs.get_indexer(
                tokens[starts] << 24 | tokens[next_pos[starts]]
            )
            return self._pair_ranks[indices] * width + (starts & (width - 1))

        trees = np.empty((len(lengths), 2 * width), np.uint32)
        trees[:, width:] = get_pair_keys(cells).reshape(-1, width)
        level_offsets = [width >> depth for depth in range(1, width.bit_length())]
        for offset in level_offsets:
            children = trees[:, 2 * offset : 4 * offset]
            trees[:, offset : 2 * offset] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        flat_trees = trees.reshape(-1)

        def update(starts: np.ndarray, values: np.ndarray | int) -> None:
            nodes = width + (starts & (width - 1))
            tree_offsets = 2 * (starts & -width)
            flat_trees[indices := tree_offsets + nodes] = values
            for _ in level_offsets:
                values = np.minimum(values, flat_trees[indices ^ 1])
                nodes >>= 1
                flat_trees[indices := tree_offsets + nodes] = values

        unfinished = np.arange(len(lengths))
        while len(unfinished := unfinished[trees[unfinished, 1] < _NO_RANK * width]):
            ranks, positions = np.divmod(trees[unfinished, 1], width)
            starts = unfinished * width + positions
            right_starts = next_pos[starts]
            tokens[starts], tokens[right_starts] = ranks, _NO_RANK
            next_pos[starts] = next_pos[right_starts]
            prev_pos[next_pos[starts]] = starts
            update(right_starts, _NO_RANK * width)
            update(starts, get_pair_keys(starts))
            update(prev_pos[starts], get_pair_keys(prev_pos[starts]))
        return tokens
