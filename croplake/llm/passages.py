"""Passages that repeat across documents, whole or with small changes.

Of every SPAN neighbouring hashes of GRAM words the smallest is a seed. Seeds that
several documents share are linked to their first occurrence in the table, so a passage in
n documents gives n - 1 links per seed, not all pairs. Runs of seeds that no such first text
has whole are linked to the first text that does. The seeds that a document shares
with one other are chained in order: a chain gains by each match and pays for words
skipped on either side; a Fenwick tree over the other document's positions finds the best
chain to extend. The words around and between the matches of a chain are then compared, and
every stretch of it that is long enough, with enough words that agree, is a passage.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplake.llm import words as W
from croplake.session import materialize

#: Short and dense enough that 99 of 100 passages of 50 words keep a seed when every fifth word is replaced.
GRAM, SPAN = 5, 6
MIN_WORDS = 50
SIMILARITY = 0.8
#: Two texts with the same MIN_WORDS words have the same seeds in a stretch of RUN words, whatever lies around. Seeds within LONG_RUN have MIN_WORDS words.
RUN = MIN_WORDS - GRAM - 2 * (SPAN - 1)
LONG_RUN = MIN_WORDS + 1
#: Shared seeds within RUN words from which on they may be more than chance; unchanged words have 6 at least.
RUN_SEEDS = 4
GAP_COST = 0.1
#: Words compared beyond the outermost seeds of a chain, and how many at a time.
REACH, BLOCK = 100, 32

Run = tuple[int, int, int]  # where words agree: first word here, first word there, number of words


def seeds(hashes: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which grams are smallest in some SPAN neighbouring ones of their text; all if there are fewer.

    ``hashes`` are those at the word positions ``at``; ``text`` is the text of each gram.
    """
    n = len(hashes)
    chosen = np.zeros(n, dtype=bool)
    if n >= SPAN:
        best = np.arange(n)
        width = 1
        while width < SPAN:  # the smallest of twice as many, or of just SPAN
            step = min(width, SPAN - width)
            left, right = best[:-step], best[step:]
            best = np.where(hashes[right] < hashes[left], right, left)
            width += step
        whole = text[:len(best)] == text[SPAN - 1:]
        chosen[best[whole]] = True
    few = np.bincount(text, minlength=1)[text] < SPAN if n else chosen
    return chosen | few


def occurrences(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many equal hashes precede each one in its text."""
    key = W.mix(hashes ^ W.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    n = np.arange(len(key))
    first = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    out = np.empty(len(key), dtype=np.int64)
    out[order] = n - np.maximum.accumulate(np.where(first, n, 0))
    return out


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per seed."""
    for batch in batches:
        ids = batch.column("_at").to_numpy()
        for texts in W.text_chunks(batch.column("text")):
            words = W.split_words(texts, lower=True)
            at, grams = W.gram_hashes(words, GRAM)
            if not len(at):
                continue
            pick = seeds(grams, words.text[at], at)
            at, grams = at[pick], grams[pick]
            text = words.text[at]
            # In a text that repeats itself, the first seed of a kind matches the first elsewhere, and so on.
            grams = W.mix(grams + occurrences(grams, text).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array(grams.view(np.int64)), pa.array(ids[texts.first + text]),
                pa.array((at - np.searchsorted(words.text, text)).astype(np.int32))], ["h", "_at", "pos"])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text as two bytes of their hashes each."""
    for batch in batches:
        for texts in W.text_chunks(batch.column("text")):
            words = W.split_words(texts, lower=True)
            n = len(texts.offsets) - 1
            ends = 2 * np.searchsorted(words.text, np.arange(n + 1))
            codes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
                None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(words.hash.astype(np.uint16).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("_at").slice(texts.first, n), codes.cast(pa.binary())], ["_at", "codes"])


def chains(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Groups of matches (x, y), sorted, that follow each other on both sides; as indexes, best chain first.

    A match scores GRAM plus the best chain that ends before it on both sides, less
    GAP_COST for every word between them on either side; it starts anew if that is no gain.
    Every match is in one chain: where chains share a beginning, the best has it.
    """
    ys = sorted({y for _, y in matches})
    rank = {y: i + 1 for i, y in enumerate(ys)}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ys) + 1)  # prefix maxima of score + GAP_COST * (x + y)
    scores, before = [0.0] * len(matches), [-1] * len(matches)
    waiting: list[int] = []
    for i, (x, y) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < x:  # equal x never follow each other
            j = waiting.pop(0)
            value, k = (scores[j] + GAP_COST * sum(matches[j]), j), rank[matches[j][1]]
            while k <= len(ys):
                tree[k] = max(tree[k], value)
                k += k & -k
        best, k = (-1e18, -1), rank[y] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (x + y)
        if gain > 0:
            before[i] = best[1]
        scores[i] = GRAM + max(gain, 0.0)
        waiting.append(i)
    found, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def joined(matches: list[tuple[int, int]]) -> list[list[Run]]:
    """A chain as runs that overlap on neither side, parted where more than 2 * REACH words lie between."""
    parts: list[list[Run]] = []
    x_end = y_end = 0
    for x, y in matches:
        if not parts or max(x - x_end, y - y_end) > 2 * REACH:
            parts.append([(x, y, GRAM)])
        else:
            last_x, last_y, _ = parts[-1][-1]
            if x - y == last_x - last_y and x <= x_end:
                parts[-1][-1] = (last_x, last_y, x + GRAM - last_x)
            else:
                over = max(x_end - x, y_end - y, 0)
                parts[-1].append((x + over, y + over, GRAM - over))
        x_end, y_end = x + GRAM, y + GRAM
    return parts


def agreeing(a: Sequence[int], b: Sequence[int]) -> list[Run]:
    """Runs of words that agree in a longest common subsequence of two ranges.

    Equal beginnings and ends go first. Between them bit j of a row tells whether the
    best length stays the same with word j of ``b``, so a row takes a few operations on whole numbers.
    """
    n = min(len(a), len(b))
    head = next((i for i in range(n) if a[i] != b[i]), n)
    tail = next((i for i in range(n - head) if a[-1 - i] != b[-1 - i]), n - head)
    i, j = len(a) - head - tail, len(b) - head - tail
    runs = [(len(a) - tail, len(b) - tail, tail)] if tail else []
    places: dict[int, int] = {}
    for k, word in enumerate(b[head:head + j]):
        places[word] = places.get(word, 0) | 1 << k
    if i and j and not places.keys().isdisjoint(a[head:head + i]):
        full = row = (1 << j) - 1
        rows = []
        for word in a[head:head + i]:
            same = row & places.get(word, 0)
            row = (row + same | row - same) & full
            rows.append(row)
        while i and j:
            if rows[i - 1] >> j - 1 & 1:
                j -= 1
                continue
            i -= 1
            if i and not rows[i - 1] >> j - 1 & 1:
                continue
            j -= 1
            x, y = head + i, head + j
            if runs and runs[-1][:2] == (x + 1, y + 1):
                runs[-1] = (x, y, runs[-1][2] + 1)
            else:
                runs.append((x, y, 1))
    return ([(0, 0, head)] if head else []) + runs[::-1]


def outward(a: Sequence[int], b: Sequence[int]) -> list[Run]:
    """Agreeing runs from the start of two ranges on, until less than half of BLOCK words agree."""
    found: list[Run] = []
    i = j = 0
    while True:
        more = [(i + x, j + y, n) for x, y, n in agreeing(a[i:i + BLOCK], b[j:j + BLOCK])]
        found += more
        if 2 * sum(n for _, _, n in more) < BLOCK:
            return found
        i, j = more[-1][0] + more[-1][2], more[-1][1] + more[-1][2]


def align(runs: list[Run], a: Sequence[int], b: Sequence[int]) -> list[Run]:
    """``runs`` with the agreeing runs between them and up to REACH words around them."""
    x, y, _ = runs[0]
    found = [(x - i - n, y - j - n, n) for i, j, n in reversed(outward(a[max(x - REACH, 0):x][::-1], b[max(y - REACH, 0):y][::-1]))]
    for k, (x, y, n) in enumerate(runs):
        if k:
            found += [(x_end + i, y_end + j, m) for i, j, m in agreeing(a[x_end:x], b[y_end:y])]
        found.append((x, y, n))
        x_end, y_end = x + n, y + n
    return found + [(x_end + i, y_end + j, n) for i, j, n in outward(a[x_end:x_end + REACH], b[y_end:y_end + REACH])]


def stretches(runs: list[Run]) -> list[tuple[int, int, int, int, float]]:
    """(begin, end, other begin, other end, similarity) of every passage among agreeing runs in order.

    The longest stretch that is similar enough comes first, then those beside it. At
    its ends at least half of the words agree; MIN_WORDS words without any part it.
    """
    if sum(n for _, _, n in runs) < SIMILARITY * MIN_WORDS:
        return []
    x, y, n = np.array(runs, dtype=np.int64).T
    x_end, y_end, total = x + n, y + n, np.cumsum(n)
    gap = np.append(0, np.maximum(x[1:] - x_end[:-1], y[1:] - y_end[:-1]))
    gain = np.cumsum(n - gap)
    cuts = [0, *np.flatnonzero(gap >= MIN_WORDS).tolist(), len(n)]
    left, found = list(zip(cuts, cuts[1:])), []
    while left:
        first, stop = left.pop()
        if first == stop or total[stop - 1] - total[first] + n[first] < SIMILARITY * MIN_WORDS:
            continue
        size, begin, end = 0, first, first
        for i in range(first, stop):
            if x_end[stop - 1] - x[i] <= size:
                break
            agreed = total[i:stop] - total[i] + n[i] + 1e-9
            good = np.flatnonzero((agreed >= SIMILARITY * (x_end[i:stop] - x[i])) & (agreed >= SIMILARITY * (y_end[i:stop] - y[i])))
            j = i + int(good[-1])
            if x_end[j] - x[i] > size:
                size, begin, end = x_end[j] - x[i], i, j
        while True:  # leave out ends where most words differ
            last = end - int(np.argmax(gain[begin:end + 1][::-1]))
            start = begin + int(np.argmin((gain - n)[begin:last + 1]))
            if (start, last) == (begin, end):
                break
            begin, end = start, last
        sizes = int(x_end[end] - x[begin]), int(y_end[end] - y[begin])
        similarity = float(total[end] - total[begin] + n[begin]) / max(sizes)
        if min(sizes) >= MIN_WORDS and similarity >= SIMILARITY:
            found.append((int(x[begin]), int(x_end[end]), int(y[begin]), int(y_end[end]), similarity))
        left += [(first, begin), (end + 1, stop)]
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word ranges of both texts that the chains of a pair need; the chains come with the first."""
    for batch in batches:
        rows = []
        for at, other, found in zip(*(batch.column(c) for c in ("_at", "other", "matches"))):
            at, other = at.as_py(), other.as_py()
            matches = sorted(set(zip(*(found.values.field(i).to_pylist() for i in range(2)))))
            parts = [part for chain in chains(matches) for part in joined([matches[i] for i in chain])]
            runs = [[v for run in part for v in run] for part in parts]
            for side in (0, 1):
                begin = end = -1
                for low, high in [*sorted((max(p[0][side] - REACH, 0), p[-1][side] + p[-1][2] + REACH) for p in parts), (1 << 31, 0)]:
                    if low > end:
                        if end >= 0:
                            rows.append((at, other, (at, other)[side], side, begin, end - begin, runs))
                            runs = None
                        begin = low
                    end = max(end, high)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.list_(pa.int32()))))],
                ["at", "other", "_at", "side", "start", "size", "runs"])


def pair_passages(parts: list[list[Run]], ranges: tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]) -> list[tuple[int, int, int, int, float]]:
    """Passages of a text along its chains with another; a word is in one passage at most."""
    starts = [[start for start, _ in side] for side in ranges]
    codes = [[np.frombuffer(c, np.uint16).tolist() for _, c in side] for side in ranges]
    found: list[tuple[int, int, int, int, float]] = []
    for part in sorted(parts, key=lambda runs: -sum(n for _, _, n in runs)):
        free: dict[int, list[Run]] = {}
        for x, y, n in part:
            k = bisect_right(found, x, key=lambda f: f[0])
            if not k or found[k - 1][1] <= x:
                free.setdefault(k, []).append((x, y, min(n, found[k][0] - x) if k < len(found) else n))
        new = []
        for k, runs in free.items():
            i, j = (bisect_right(s, v) - 1 for s, v in zip(starts, runs[0]))
            low = max(starts[0][i], found[k - 1][1] if k else 0)
            high = found[k][0] if k < len(found) else 1 << 31
            y_low = starts[1][j]
            new += [(a + low, b + low, c + y_low, d + y_low, s) for a, b, c, d, s in stretches(align(
                [(x - low, y - y_low, n) for x, y, n in runs], codes[0][i][low - starts[0][i]:high - starts[0][i]], codes[1][j]))]
        found = sorted(found + new)
    return found


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["_at", "other", "begin", "end", "other_begin", "other_end", "similarity"]
    for batch in batches:
        rows = []
        for at, other, found in zip(*(batch.column(c) for c in ("at", "other", "ranges"))):
            parts, ranges = [], ([], [])
            for side, start, codes, runs in sorted(zip(*(found.values.field(i).to_pylist() for i in range(4))), key=lambda r: r[:2]):
                ranges[side].append((start, codes))
                parts += [list(zip(r[::3], r[1::3], r[2::3])) for r in runs or []]
            rows += [(at.as_py(), other.as_py(), *passage) for passage in pair_passages(parts, ranges)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def whole_passages(found: list[tuple[int, int, int]]) -> list[int]:
    """Which passages (begin, end, other) of a text to report, as indexes: none inside a longer one, the first text of equal ones.

    Ends may differ by GRAM words.
    """
    kept: list[int] = []
    for i in sorted(range(len(found)), key=lambda i: (found[i][0] - found[i][1], found[i][2])):
        begin, end, other = found[i]
        around = next((k for k, j in enumerate(kept) if found[j][0] - GRAM <= begin and end <= found[j][1] + GRAM), None)
        if around is None:
            kept.append(i)
        elif other < found[kept[around]][2] and found[kept[around]][1] - found[kept[around]][0] - end + begin <= GRAM:
            kept[around] = i
    return kept


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for found in batch.column("found"):
            ranges = list(zip(*(found.values.field(c).to_pylist() for c in ("begin", "end", "other"))))
            keep.append(found.values.take(pa.array(whole_passages(ranges), pa.int64())))
        if keep:
            rows = pa.concat_arrays(keep)
            yield pa.RecordBatch.from_arrays(rows.flatten(), [f.name for f in rows.type])


def _matches(shared: DataFrame) -> DataFrame:
    """(_at, other, pos, other_pos) of the seeds that texts share with an earlier one.

    Each seed is linked to the first text that has it. Where neighbouring seeds have different first
    texts, none of these may hold the whole passage. So runs of 2, of 4 and of all seeds within RUN or LONG_RUN
    words are linked as well, to the first text that has the same run, by all seeds that both texts share. A
    passage of less than about 65 words can still be missed if that text has most of it, but not MIN_WORDS words.
    """
    first = shared.groupBy("h").agg(F.min(F.struct("_at", "pos")).alias("first"))
    linked = materialize(shared.join(first, "h"), "linked-seeds")
    matches = linked.where("_at <> first._at").select("_at", F.col("first._at").alias("other"), "pos", F.col("first.pos").alias("other_pos"))

    ahead = Window.partitionBy("_at").orderBy("pos").rangeBetween(0, LONG_RUN)
    far = linked.select("_at", "pos", F.collect_list(F.struct("h", F.col("first._at").alias("first"), "pos")).over(ahead).alias("far"))
    near = far.where(F.size("far") >= RUN_SEEDS).where("array_min(far.first) <> array_max(far.first)").select(
        "_at", "far", F.filter("far", lambda seed: seed["pos"] <= F.col("pos") + RUN).alias("near")).where(F.size("near") >= RUN_SEEDS)
    runs = materialize(near.select("_at", F.explode(F.array(F.slice("near", 1, 2), F.slice("near", 1, 4), "near", "far")).alias("run")).where(
        "array_min(run.first) <> array_max(run.first)").select(
        "_at", F.xxhash64("run.h").alias("run"), F.array_contains("run.first", F.col("_at")).alias("linked")), "seed-runs")
    # The first text of a seed in the run is linked by that seed already.
    owners = runs.groupBy("run").agg(F.min("_at").alias("other"), F.max("_at").alias("last"), F.bool_or("linked").alias("linked"))
    pairs = runs.drop("linked").join(owners.where("other < last AND NOT linked"), "run").where("_at <> other").select("_at", "other").distinct()
    more = pairs.join(shared, "_at").join(
        shared.select("h", F.col("_at").alias("other"), F.col("pos").alias("other_pos")), ["other", "h"])
    return matches.unionByName(more.select("_at", "other", "pos", "other_pos"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that an earlier row of ``docs`` has as well.

    doc_id, begin, end: the document and its word range; other_doc_id, other_begin,
    other_end: the first document with it and its range there; similarity: the share
    of words that agree in order. Around the seeds words are compared by two bytes of their
    hash, so a range can be a word too long, once in 65,536 times. Passages have MIN_WORDS words at least. A whole copy is one long
    passage; texts that share several passages with others between have a row for each. Of copies within one text, as many are found as earlier texts hold. A-Z is lower-cased. Null, empty and short texts have none; rows without
    an id appear with a null id. ``docs`` must be a stored table, whose rows come in
    the same order each time. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("_at"))
    found = rows.select("_at", "text").mapInArrow(_find_seeds, "h long, _at long, pos int")
    repeated = found.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(found.join(repeated, "h", "left_semi"), "shared-seeds")
    pairs = _matches(shared).groupBy("_at", "other").agg(F.collect_list(F.struct("pos", "other_pos")).alias("matches"))
    ranges = pairs.mapInArrow(_ranges, "at long, other long, _at long, side int, start int, size int, runs array<array<int>>")
    codes = rows.select("_at", "text").mapInArrow(_word_codes, "_at long, codes binary")
    both = ranges.join(codes, "_at").groupBy("at", "other").agg(F.collect_list(F.struct(
        "side", "start", F.expr("substring(codes, 2 * start + 1, 2 * size)").alias("codes"), "runs")).alias("ranges"))
    schema = "_at long, other long, begin long, end long, other_begin long, other_end long, similarity double"
    found = both.mapInArrow(_passages, schema).groupBy("_at").agg(F.collect_list(F.struct(
        "_at", "other", "begin", "end", "other_begin", "other_end", "similarity")).alias("found"))
    passages = materialize(found.select("found").mapInArrow(_reported, schema), "passages")
    ids = rows.select("_at", "doc_id")
    return passages.join(ids, "_at").drop("_at").join(
        ids.select(F.col("_at").alias("other"), F.col("doc_id").alias("other_doc_id")), "other").select(
        "doc_id", "begin", "end", "other_doc_id", "other_begin", "other_end", "similarity")
