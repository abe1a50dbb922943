"""Word shingles as 64-bit hashes, and SuperMinHash signatures over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from adyield.llm.batches import words

#: Bands and slots a band; slots must be a power of two in all.  At a similarity of 0.8
#: two documents share at least one band but for about 8 cases in a million.
BANDS, BAND_SLOTS = 64, 8
SLOTS = BANDS * BAND_SLOTS
#: Shingles whose signatures are computed together.
GROUP = 400_000


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, a blank one none."""
    found = words(text)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    take = min(size, len(h))
    if not take:
        return h
    out = np.full(len(h) - take + 1, take, np.uint64)
    for k in range(take):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - take + k + 1])
    return np.unique(out)


def set_hash(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def ranked_slots(own: np.ndarray, j: int) -> np.ndarray:
    """Slot number ``j`` in the permutation of each element, drawn from the 64 bits ``own`` of it.

    Each round is one-to-one on the slots.  Plain steps of equal width would be so
    regular that one differing element could spoil every band of a tiny set.
    """
    slot = np.uint64(j)
    for k in (0, 20, 40):
        slot = (slot * (own >> np.uint64(k + 9) | np.uint64(1)) + (own >> np.uint64(k))) & np.uint64(SLOTS - 1)
        slot ^= slot >> np.uint64(4)
    return slot.astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values for each non-empty set.

    Every element ranks all slots by a permutation of its own and offers slot
    number ``j`` of it a value in ``[j, j + 1)``; a slot keeps the least value
    offered.  The ranks of one element differ, which makes the estimate
    steadier than independent hashes, and a set is done as soon as no later
    rank can win a slot.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    own = mixed(element + np.uint64(0xD1B54A32D192ED03))
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    for j in range(SLOTS):
        value = (np.uint64(j) << np.uint64(48)) | (mixed(element + np.uint64(j)) >> np.uint64(16))
        np.minimum.at(best.reshape(-1), owner * SLOTS + ranked_slots(own, j), value)
        live = np.flatnonzero(np.bincount(owner, minlength=len(sets)))
        going = np.zeros(len(sets), bool)
        going[live[best[live].max(axis=1) >= np.uint64(j + 1) << np.uint64(48)]] = True
        keep = going[owner]
        if not keep.all():
            owner, element, own = owner[keep], element[keep], own[keep]
        if not len(owner):
            break
    return best


def band_keys(best: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature, different between bands."""
    parts = best.reshape(len(best), BANDS, BAND_SLOTS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(best), BANDS))
    for k in range(BAND_SLOTS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def described(batch: Iterable[str | None], size: int) -> Iterator[tuple[int, bytes | None, list[int]]]:
    """For each text: the size of its shingle set, a 128-bit hash of the set, and its band keys."""
    def flush(sets: list[np.ndarray]) -> Iterator[tuple[int, bytes | None, list[int]]]:
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(full)) if full else ())
        for s in sets:
            yield (len(s), set_hash(s), next(keys)) if len(s) else (0, None, [])

    sets, held = [], 0
    for text in batch:
        sets.append(shingle_set(text, size))
        held += len(sets[-1])
        if held > GROUP or len(sets) >= 2000:
            yield from flush(sets)
            sets, held = [], 0
    yield from flush(sets)
