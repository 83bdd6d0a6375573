"""Finding every window of a corpus that repeats, without shuffling the corpus window by window.

A window is ``length`` consecutive symbols (bytes or words) of one document. Its
anchor is the run of ``gram`` symbols in it with the least hash, so equal
windows have equal anchors, and neighbouring windows mostly share one. The work
goes in three steps:

1. Anchors are dealt out by hash; those found once in the corpus end there.
2. Around each repeated anchor a document is cut into a segment, which holds all
   windows with that anchor. Segments are dealt out by anchor, so that all
   possible partners of a window meet, and a matcher decides which windows repeat.
3. The spans of repeated windows go back to their documents.

In steps 1 and 2 each task first settles what repeats within its own batch and
sends one example of it, so a passage in a third of all documents reaches its
bucket once for each batch and not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.arrays import Texts, mixed, ragged, run_hashes, text_slices
from tidewater.llm.storage import stored

# Segments are matched in blocks of about this many symbols.
BLOCK_SYMBOLS = 1 << 19


@dataclass(frozen=True)
class Segments:
    """Pieces of documents, one after the other in ``symbols``; ``docs`` orders documents by age."""

    symbols: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    known: np.ndarray


@dataclass(frozen=True)
class Windows:
    """What repeats: ``symbols`` gives a text's symbols and the bounds of each text's.

    ``match`` says for every symbol of some segments whether the window that
    starts there repeats. With ``earlier_only`` a window repeats if a document
    of a smaller id holds it, else if it is anywhere else.
    """

    length: int
    gram: int
    earlier_only: bool
    symbols: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    match: Callable[[Segments], np.ndarray]


@dataclass
class Runs:
    """Neighbouring windows with one anchor: starts of the first and last window, place and hash of the anchor, text."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray
    text: np.ndarray


_BYTE_HASHES = mixed(np.arange(256, dtype=np.uint64), 3)


def hashes_of(symbols: np.ndarray) -> np.ndarray:
    """A hash for each symbol: words are hashes already, bytes are looked up."""
    return _BYTE_HASHES[symbols] if symbols.dtype == np.uint8 else symbols


def window_runs(hashes: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> Runs:
    """The runs of all windows that lie within one text; ``bounds`` are the texts' bounds in ``hashes``."""
    sizes = np.diff(bounds)
    starts = bounds[:-1][sizes >= length]
    windows = ragged(starts, sizes[sizes >= length] - length + 1)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none)
    grams = run_hashes(hashes, gram)
    # The upper half ranks a gram, the lower half is its place, so ties go to the first.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    want, have = length - gram + 1, 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    ends = np.append(begins[1:], len(anchor)) - 1
    first, anchor = windows[begins], anchor[begins]
    return Runs(first, windows[ends], anchor, grams[anchor], np.searchsorted(bounds, first, side="right") - 1)


def _dealt(buckets: np.ndarray, columns: dict[str, np.ndarray], count: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The entries of every bucket that has some."""
    order = np.argsort(buckets.astype(np.uint16) if count < 1 << 16 else buckets, kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(count + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[b] : cuts[b + 1]]
        yield int(b), {name: values[rows] for name, values in columns.items()}


def _anchors(windows: Windows, buckets: int):
    """Rows of one bucket each: anchors to compare, and in ``settled`` places of anchors known to repeat."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            found = []
            for texts in text_slices(batch.column("text")):
                symbols, bounds = windows.symbols(texts)
                runs = window_runs(hashes_of(symbols), bounds, windows.length, windows.gram)
                found.append((runs.hash, keys[texts.first + runs.text], (runs.anchor - bounds[runs.text]).astype(np.uint32)))
            if not found:
                continue
            hashes, key, place = map(np.concatenate, zip(*found))
            _, example, same, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = count[same] > 1
            example.sort()  # a document's anchors stay together, which compresses well
            rows = []
            sent = {"hash": (hashes[example] >> np.uint64(32)).astype(np.uint32), "key": key[example], "place": place[example], "known": known[example]}
            for b, part in _dealt((hashes[example] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets), sent, buckets):
                rows.append({"bucket": b, "settled": False} | {k: v.tobytes() for k, v in part.items()})
            for b, part in _dealt(mixed(key[known].view(np.uint64)) % np.uint64(buckets), {"key": key[known], "place": place[known]}, buckets):
                rows.append({"bucket": b, "settled": True} | {k: v.tobytes() for k, v in part.items()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=ANCHOR_ROWS)

    return deal


ANCHOR_ROWS = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("hash", pa.binary()), ("key", pa.binary()), ("place", pa.binary()), ("known", pa.binary())])
ANCHOR_DDL = "bucket int, settled boolean, hash binary, key binary, place binary, known binary"


def _joined(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), dtype=dtype)


def _per_key(keys: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row for each key with its values as binary."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1 if len(keys) else np.zeros(0, np.int64)
    begins = np.concatenate([[0], cuts]).astype(np.int64) if len(keys) else cuts
    ends = np.append(begins[1:], len(keys))
    packed = values.tobytes()
    width = len(packed) // max(len(values), 1)
    parts = [packed[a * width : b * width] for a, b in zip(begins.tolist(), ends.tolist())]
    return pa.table({"key": pa.array(keys[begins], pa.int64()), name: pa.array(parts, pa.binary())})


HOME_DDL = "home int, key binary, value binary"


def _to_homes(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """The keys and their values, one row for each bucket of keys."""
    rows = [{"home": b} | {k: v.tobytes() for k, v in part.items()} for b, part in _dealt(mixed(keys.view(np.uint64)) % np.uint64(buckets), {"key": keys, "value": values}, buckets)]
    return pa.Table.from_pylist(rows, schema=pa.schema([("home", pa.int32()), ("key", pa.binary()), ("value", pa.binary())]))


def _gathered(name: str, width: int):
    """One row for each key of a bucket, with all its values."""

    def gather(table: pa.Table) -> pa.Table:
        values = _joined(table, "value", np.dtype((np.void, width)))
        return _per_key(_joined(table, "key", np.int64), values, name)

    return gather


def _repeated_anchors(buckets: int):
    return lambda table: _to_homes(*_anchor_places(table), buckets)


def _anchor_places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of documents and places in them of anchors found more than once.

    A bucket holds all rows of its anchors.
    """
    settled = table.filter(table.column("settled"))
    table = table.filter(pc.invert(table.column("settled")))
    hashes, known = _joined(table, "hash", np.uint32), _joined(table, "known", bool)
    _, same = np.unique(hashes, return_inverse=True)
    count = np.bincount(same, weights=1.0 + known)[same] if len(same) else np.zeros(0)
    hit = (count > 1) & ~known  # places of known ones come settled
    keys = np.concatenate([_joined(table, "key", np.int64)[hit], _joined(settled, "key", np.int64)])
    places = np.concatenate([_joined(table, "place", np.uint32)[hit], _joined(settled, "place", np.uint32)])
    return keys, places


SEGMENT_ROWS = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_())] + [(n, pa.binary()) for n in ("anchor", "symbols", "size", "doc", "key", "place", "known", "spans")])
SEGMENT_DDL = "bucket int, settled boolean, anchor binary, symbols binary, size binary, doc binary, key binary, place binary, known binary, spans binary"


def _segments(windows: Windows, buckets: int):
    """Cut documents around their repeated anchors; spans that repeat within the batch are settled at once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc"))
            places, found = batch.column("places").to_pylist(), []
            for texts in text_slices(batch.column("text")):
                symbols, bounds = windows.symbols(texts)
                hashes = hashes_of(symbols)
                runs = window_runs(hashes, bounds, windows.length, windows.gram)
                wanted = [np.frombuffer(places[texts.first + i], dtype=np.uint32).astype(np.int64) + bounds[i] for i in range(len(texts))]
                hit = np.zeros(len(symbols) + 1, dtype=bool)
                hit[np.concatenate(wanted)] = True
                use = np.flatnonzero(hit[runs.anchor])
                first, last, text = runs.first[use], runs.last[use], runs.text[use]
                whole, size = run_hashes(hashes, windows.length), last - first + windows.length
                found.append(
                    {
                        # A segment's first and last window cover it, so their hashes name it.
                        "name": mixed(whole[first] + mixed(whole[last] + size.astype(np.uint64))) if len(use) else runs.hash[:0],
                        "anchor": runs.hash[use],
                        "size": size,
                        "doc": docs[texts.first + text],
                        "key": keys[texts.first + text],
                        "place": (first - bounds[text]).astype(np.uint32),
                        "symbols": symbols[ragged(first, size)],
                    }
                )
            if found:
                yield pa.RecordBatch.from_pylist(list(_settled(windows, buckets, found)), schema=SEGMENT_ROWS)

    return deal


def _settled(windows: Windows, buckets: int, found: list[dict[str, np.ndarray]]) -> Iterator[dict]:
    """Rows of spans known to repeat from this batch alone, and of the segments that others must be compared with."""
    every = {c: np.concatenate([f[c] for f in found]) for c in found[0]}
    name, doc, key, size, place = (every[c] for c in ("name", "doc", "key", "size", "place"))
    _, example, same, count = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
    if windows.earlier_only:
        oldest = np.full(len(count), np.iinfo(np.int64).max)
        np.minimum.at(oldest, same, doc)
        settled = doc > oldest[same]
        send = np.flatnonzero(~settled)
    else:
        settled, send = count[same] > 1, np.sort(example)
    begin, anchor = np.cumsum(size) - size, every["anchor"][send]
    sent = {"anchor": (anchor >> np.uint64(32)).astype(np.uint32), "begin": begin[send], "size": size[send].astype(np.uint16), "doc": doc[send], "key": key[send], "place": place[send], "known": settled[send]}
    for b, part in _dealt((anchor & np.uint64(0xFFFFFFFF)) % np.uint64(buckets), sent, buckets):
        part["symbols"] = every["symbols"][ragged(part.pop("begin"), part["size"].astype(np.int64))]
        yield {"bucket": b, "settled": False} | {k: v.tobytes() for k, v in part.items()}
    spans = np.stack([place, place + size.astype(np.uint32)], axis=1)[settled]
    for b, part in _dealt(mixed(key[settled].view(np.uint64)) % np.uint64(buckets), {"key": key[settled], "spans": spans}, buckets):
        yield {"bucket": b, "settled": True} | {k: v.tobytes() for k, v in part.items()}


def _copies(symbols: np.ndarray, begin: np.ndarray, size: np.ndarray, doc: np.ndarray, earlier_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which segments repeat in full because an equal one is there, and which need no search as an equal one stands for them."""
    settled, spare = np.zeros(len(size), dtype=bool), np.zeros(len(size), dtype=bool)
    if not len(size):
        return settled, spare
    factor = mixed(np.arange(int(size.max()), dtype=np.uint64), 5) | np.uint64(1)
    name = np.empty(len(size), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(begin, np.arange(0, len(symbols), BLOCK_SYMBOLS)), len(size)))
    for a, b in zip(cuts[:-1], cuts[1:]):  # hashes take eight times the memory of bytes
        part = symbols[begin[a] : begin[b - 1] + size[b - 1]]
        places = ragged(np.zeros(b - a, np.int64), size[a:b])
        name[a:b] = np.add.reduceat(mixed(hashes_of(part) * factor[places]), begin[a:b] - begin[a])
    order = np.lexsort((doc, name))
    name, doc = name[order], doc[order]
    first = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
    count = np.diff(np.append(first, len(name)))
    if earlier_only:
        settled[order] = spare[order] = doc > np.repeat(doc[first], count)
    else:
        settled[order] = np.repeat(count > 1, count)
        spare[order] = np.arange(len(name)) > np.repeat(first, count)
    return settled, spare


def _matched(windows: Windows, kind: np.dtype, buckets: int):
    """Spans of repeated windows in one bucket of segments, block by block of anchors."""

    def match(table: pa.Table) -> pa.Table:
        settled = table.filter(table.column("settled"))
        table = table.filter(pc.invert(table.column("settled")))
        keys, spans = [_joined(settled, "key", np.int64)], [_joined(settled, "spans", np.uint32).reshape(-1, 2)]
        anchor, size = _joined(table, "anchor", np.uint32), _joined(table, "size", np.uint16).astype(np.int64)
        symbols = _joined(table, "symbols", kind)
        doc, key = _joined(table, "doc", np.int64), _joined(table, "key", np.int64)
        place, known = _joined(table, "place", np.uint32), _joined(table, "known", bool)
        begin = np.cumsum(size) - size
        # Only segments that differ are searched; the oldest of equal ones stands for all.
        same, spare = _copies(symbols, begin, size, doc, windows.earlier_only)
        keys.append(key[same])
        spans.append(np.stack([place[same], place[same] + size[same].astype(np.uint32)], axis=1))
        order = np.argsort(anchor, kind="stable")
        order = order[~spare[order]]
        changed = np.diff(anchor[order].astype(np.int64), prepend=-1) != 0
        order = order[~(changed & np.append(changed[1:], True))]  # a segment without a partner has no repeats left
        total = np.cumsum(size[order])
        changes = np.append(np.flatnonzero(np.diff(anchor[order])) + 1, len(order))
        at = 0
        while at < len(order):
            limit = (total[at - 1] if at else 0) + BLOCK_SYMBOLS
            fits = changes[(changes > at)]
            fit = np.searchsorted(total[fits - 1], limit, side="right")
            to = int(fits[max(fit - 1, 0)])
            rows = order[at:to]
            at = to
            if len(rows) < 2:
                continue
            sizes = size[rows]
            repeats = windows.match(Segments(symbols[ragged(begin[rows], sizes)], sizes, doc[rows], known[rows]))
            starts = np.flatnonzero(repeats)
            if not len(starts):
                continue
            owner = np.repeat(np.arange(len(rows)), sizes)[starts]
            # Neighbouring windows of a segment make one span.
            cut = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
            low, high, owner = starts[cut], starts[np.append(cut[1:], len(starts)) - 1] + windows.length, owner[cut]
            shift = place[rows][owner].astype(np.int64) - (np.cumsum(sizes) - sizes)[owner]
            keys.append(key[rows][owner])
            spans.append(np.stack([low + shift, high + shift], axis=1).astype(np.uint32))
        return _to_homes(np.concatenate(keys), np.concatenate(spans), buckets)

    return match


def repeated_spans(docs: DataFrame, windows: Windows, kind: np.dtype) -> DataFrame:
    """Add ``spans`` to documents ``(key, doc, text)``: packed uint32 pairs, start and end of repeated spans.

    ``key`` tells rows apart and ``doc`` is their age, both never NULL; rows with
    an equal key are copies. The number of buckets is that of the session's
    shuffle partitions, which should grow with the corpus.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("key", "text").mapInArrow(_anchors(windows, buckets), ANCHOR_DDL)
    places = dealt.groupBy("bucket").applyInArrow(_repeated_anchors(buckets), HOME_DDL)
    places = stored(places.groupBy("home").applyInArrow(_gathered("places", 4), "key bigint, places binary"), "anchors")
    cut = docs.join(places, "key").select("key", "doc", "text", "places").mapInArrow(_segments(windows, buckets), SEGMENT_DDL)
    spans = cut.groupBy("bucket").applyInArrow(_matched(windows, kind, buckets), HOME_DDL)
    spans = stored(spans.groupBy("home").applyInArrow(_gathered("spans", 8), "key bigint, spans binary"), "spans")
    return docs.join(spans, "key", "left")


def ordered(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the pairs ``(high, low)``, numbers up to their count, and the rank of each place's pair."""
    n = len(high)
    bits = n.bit_length()
    if 3 * bits <= 64:  # one sort of plain numbers is many times faster than one of places
        bits = np.uint64(bits)
        packed = (((high.astype(np.uint64) << bits) | low.astype(np.uint64)) << bits) | np.arange(n, dtype=np.uint64)
        packed.sort()
        order, pair = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
        new = np.append(True, pair[1:] != pair[:-1])
    else:
        order = np.lexsort((low, high))
        new = np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.cumsum(new)
    return order, rank


def sorted_suffixes(rank: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Places in the order of the strings that start there, compared to at least ``depth`` symbols.

    ``rank`` numbers the places from 1 by their first ``reach`` symbols, fewer than ``depth``.
    """
    while True:
        rest = np.zeros_like(rank)
        rest[: max(len(rank) - reach, 0)] = rank[reach:]
        order, rank = ordered(rank, rest)
        reach *= 2
        if reach >= depth:
            return order


def covered(spans: bytes | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a span."""
    pairs = np.frombuffer(spans or b"", dtype=np.uint32).reshape(-1, 2)
    edges = np.bincount(pairs[:, 0], minlength=size + 1) - np.bincount(pairs[:, 1], minlength=size + 1)
    return np.cumsum(edges[:size]) > 0
