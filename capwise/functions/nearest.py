"""The most similar of many names, computed for all of them at once.

The similarity is that of ``capwise.functions.similarity``: 200 * L over both lengths,
L being the length of the longest common subsequence.  One step of the bit-parallel
recurrence takes a character of the wanted name for every other name together.
Shared letters bound L from above, so only names that can still beat the best one
so far are compared.
"""

from __future__ import annotations

import numpy as np

#: Names compared before the others' bounds are tested again.
ROUNDS = (8, 32, 128)
WORD = 64


class Names:
    """Names to be searched, with the places of every character."""

    def __init__(self, keys: list[str], toks: list[str]):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.keys = [keys[i] for i in order]
        toks = [toks[i] for i in order]
        self.lengths = np.array([len(t) for t in toks])
        codes = np.frombuffer("".join(toks).encode("utf-32-le"), np.uint32)
        letters, letter = np.unique(codes, return_inverse=True)
        self.letters = {chr(c): i for i, c in enumerate(letters)}
        name = np.repeat(np.arange(len(toks)), self.lengths)
        at = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        words = max(1, -(-int(self.lengths.max(initial=0)) // WORD))
        self.places = np.zeros((len(letters), words, len(toks)), np.uint64)
        np.bitwise_or.at(self.places, (letter, at // WORD, name), np.uint64(1) << (at % WORD).astype(np.uint64))
        # Letter counts of the whole names, their front and their back halves.
        small = np.uint8 if self.lengths.max(initial=0) < 128 else np.int64
        back = at >= self.lengths[name] // 2
        self.counts = np.zeros((3, len(letters), len(toks)), small)
        np.add.at(self.counts, (np.where(back, 2, 1), letter, name), small(1))
        self.counts[0] = self.counts[1] + self.counts[2]

    def _bounds(self, tok: str) -> np.ndarray:
        """No less than L for each name.

        A common subsequence runs in order: what the front half of one name shares lies in
        the front half of the other, or else what its back half shares lies in the back half there.
        """
        half = len(tok) // 2
        own = sorted(set(tok) & self.letters.keys())
        theirs = self.counts[:, [self.letters[c] for c in own]]
        most = np.iinfo(theirs.dtype).max
        mine = [np.repeat(np.array([min(part.count(c), most) for c in own], theirs.dtype), len(self.keys)).reshape(len(own), len(self.keys))
                for part in (tok, tok[:half], tok[half:])]
        shared = lambda x, y: np.minimum(theirs[y], mine[x]).sum(0, dtype=theirs.dtype)
        fronts, backs = shared(1, 1), shared(2, 2)
        return np.minimum(shared(0, 0), np.minimum(np.maximum(fronts + shared(2, 0), shared(1, 0) + backs),
                                                   np.maximum(fronts + shared(0, 2), shared(0, 1) + backs)))

    def _common(self, tok: str, names: np.ndarray) -> np.ndarray:
        """L for each of these names."""
        left = np.full((self.places.shape[1], len(names)), ~np.uint64(0))
        places = {c: self.places[self.letters[c]][:, names] for c in set(tok) & self.letters.keys()}
        for c in tok:
            if c not in places:
                continue
            carry = np.zeros(len(names), np.uint64)
            for word, mask in zip(left, places[c]):
                hit = word & mask
                total = word + hit + carry
                if len(left) > 1:
                    carry = ((total < word) | ((carry == 1) & (total == word))).astype(np.uint64)
                word[:] = total | (word - hit)
        return np.bitwise_count(~left).sum(0, dtype=np.int64)

    def nearest(self, tok: str) -> tuple[str, float, int]:
        """(key, similarity, names compared) of the most similar name; ties go to the smallest key."""
        lengths = np.maximum(self.lengths + len(tok), 1)
        bounds = 200.0 * self._bounds(tok) / lengths
        open_, best, compared = np.arange(len(self.keys)), (-1.0, 0), 0
        for size in (*ROUNDS, len(self.keys)):
            if compared:
                # An equal bound can only win by a smaller key.
                bound = bounds[open_]
                open_ = open_[(bound > best[0]) | ((bound == best[0]) & (open_ < -best[1]))]
            if size < len(open_):
                order = np.argpartition(-bounds[open_], size)
                names, open_ = open_[order[:size]], open_[order[size:]]
            else:
                names, open_ = open_, open_[:0]
            if len(names):
                found = 200.0 * self._common(tok, names) / lengths[names]
                top = found.max()
                best = max(best, (float(top), -int(names[found == top].min())))
                compared += len(names)
        return self.keys[-best[1]], best[0], compared
