"""Removal of byte strings that an earlier document has.

Every string of ``length`` bytes holds a gram whose hash is the smallest in it, so
equal strings share that gram. Only stretches that several texts may have, by the
gram and the bytes next to it, are gathered by gram; their suffixes are sorted by merging, where prefix
hashes and binary search find how far two suffixes agree. Equal strings then lie
next to each other, and their bytes are compared before anything is removed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

GRAM = 16  # bytes; a power of two
GROUP_BYTES = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 48-bit hash of the gram that starts at each byte."""
    h, base, size = data.astype(np.uint64) + np.uint64(1), _BASE, 1
    while size < GRAM:
        h, base, size = h[:-size] * base + h[size:], base * base, 2 * size
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h >> np.uint64(16)


class Stretches:
    """Runs of strings of ``length`` bytes that have their smallest gram in one place, in joined texts.

    A string has the gram in its first half or in its second one, so it also holds
    the bytes after the gram or those before it. ``after`` and ``before`` are hashes
    of the gram with these: equal strings have one of them in common, while other
    strings around a frequent gram mostly have neither. They have 40 bits, the upper
    ones: next to the empty low bytes, a shuffle compresses them best.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        grams, size, span = _gram_hashes(data), 1, length - GRAM + 1
        # Of equal grams in a string the leftmost counts.
        least = (grams >> np.uint64(15) << np.uint64(31)) | np.arange(len(grams), dtype=np.uint64)
        n = len(data) - length + 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:n], least[span - size : span - size + n])
        text = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
        inside = text[:n] == text[length - 1 :]
        new = np.append(True, (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1]))
        self.first = np.flatnonzero(new & inside)  # start of the first string
        self.last = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
        at = (least[self.first] & np.uint64((1 << 31) - 1)).astype(np.int64)
        self.text, self.gram = text[self.first], grams[at].astype(np.int64)
        room = length - GRAM
        self._halfway = at - (room - room // 2)  # strings from here on have the gram in their first half
        self.has_after, self.has_before = self.last >= self._halfway, self.first < self._halfway
        further = grams[np.minimum(at + room // 2, len(grams) - 1)], grams[np.maximum(at - room // 2, 0)]
        self.after, self.before = (
            ((grams[at] * _BASE ^ other * factor) >> np.uint64(24) << np.uint64(24)).astype(np.int64)
            for other, factor in zip(further, (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)))
        )

    def shared(self, wanted_after: np.ndarray, wanted_before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches have strings with a wanted hash, and the first and last of these strings."""
        after, before = wanted_after & self.has_after, wanted_before & self.has_before
        first = np.where(before, self.first, np.maximum(self.first, self._halfway))
        last = np.where(after, self.last, np.minimum(self.last, self._halfway - 1))
        return after | before, first, last


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, joined bytes and text ends of groups of texts of bounded size."""
    texts, at = batch.column("text").cast(pa.binary()).fill_null(b""), 0
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
    while at < len(texts):
        n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), GROUP_BYTES)))
        yield at, np.frombuffer(b"".join(texts.slice(at, n).to_pylist()), np.uint8), np.cumsum(sizes[at : at + n])
        at += n


class SuffixOrder:
    """Sorts suffixes of ``data`` by their first ``length`` bytes, comparing hashes instead of bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self._data, self._length = data, length
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        self._powers = np.multiply.accumulate(powers)
        self._sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self._powers[:-1], dtype=np.uint64))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes agree in, up to ``length``, by binary search."""
        agreed = np.zeros(len(a), np.int64)
        to_a, to_b = self._powers[len(self._data) - a], self._powers[len(self._data) - b]
        from_a, from_b = self._sums[a], self._sums[b]
        step = 1 << (self._length.bit_length() - 1)
        while step:
            tried = np.minimum(agreed + step, self._length)
            same = (self._sums[a + tried] - from_a) * to_a == (self._sums[b + tried] - from_b) * to_b
            agreed = np.where(same, tried, agreed)
            step //= 2
        return agreed

    def _less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        agreed = self.common(a, b)
        last = np.minimum(agreed, self._length - 1)
        return (agreed < self._length) & (self._data[a + last] < self._data[b + last])

    def sort(self, suffixes: np.ndarray, bucket_starts: np.ndarray) -> np.ndarray:
        """The suffixes with each bucket in order: sorted runs are merged pairwise, all at once."""
        sizes = np.diff(bucket_starts, append=len(suffixes))
        start, size = np.repeat(bucket_starts, sizes), np.repeat(sizes, sizes)
        width, suffixes = 1, suffixes.copy()
        while width < sizes.max(initial=0):
            own = np.flatnonzero(size > width)
            place = own - start[own]
            pair = start[own] + place // (2 * width) * (2 * width)
            right = place // width % 2 == 1
            end = np.minimum(start[own] + size[own], pair + 2 * width)
            # How many suffixes of the other run come first; of equal ones, those of the left run do.
            low = np.where(right, pair, np.minimum(pair + width, end))
            other, high = low.copy(), np.where(right, pair + width, end)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                mine, theirs = suffixes[own[open_]], suffixes[middle]
                to_right = right[open_]
                less = self._less(np.where(to_right, mine, theirs), np.where(to_right, theirs, mine))
                earlier = less != to_right
                low[open_[earlier]] = middle[earlier] + 1
                high[open_[~earlier]] = middle[~earlier]
            merged = pair + (place - np.where(right, width, 0)) % (2 * width) + low - other
            suffixes[merged] = suffixes[own].copy()
            width *= 2
        return suffixes

    def equal_to_previous(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each suffix starts with the same ``length`` bytes as the one before it."""
        equal = np.zeros(len(suffixes), bool)
        if len(suffixes) > 1:
            found = np.flatnonzero(self.common(suffixes[:-1], suffixes[1:]) == self._length)
            for part in np.array_split(found, len(found) // 100_000 + 1):
                a, b = (suffixes[part + i][:, None] + np.arange(self._length) for i in (0, 1))
                equal[part + 1] = (self._data[a] == self._data[b]).all(axis=1)
        return equal


def _first_owners(groups: np.ndarray, stretches: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """For every string of every stretch the smallest owner of an equal one."""
    sizes = np.array([len(s) for s in stretches])
    counts = sizes - length + 1
    data = np.frombuffer(b"".join(stretches), np.uint8)
    which = np.repeat(np.arange(len(stretches)), counts)
    starts = np.arange(len(which)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    # Equal strings have the same gram and the same first eight bytes.
    head = sum(data[starts + i].astype(np.uint64) << np.uint64(8 * i) for i in range(8))
    bucket = (head * _BASE) ^ (groups[which].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(np.append(True, bucket[order][1:] != bucket[order][:-1]))
    suffixes = SuffixOrder(data, length)
    ordered = suffixes.sort(starts[order], bucket_starts)
    place = np.full(len(data), -1, np.int64)
    place[starts] = np.arange(len(starts))
    strings = place[ordered]
    classes = np.flatnonzero(~suffixes.equal_to_previous(ordered))
    least = np.minimum.reduceat(owners[which[strings]], classes)
    out = np.empty(len(which), np.int64)
    out[strings] = np.repeat(least, np.diff(classes, append=len(strings)))
    return out


def _compare(length: int):
    """Turns stretches, in order of their gram, into the spans to remove."""

    def spans(rows: dict[str, list]) -> pa.RecordBatch:
        stretches: dict[tuple[int, bytes], list[bytes]] = {}
        for gram, packed in zip(rows["gram"], rows["stretch"]):
            size = int.from_bytes(packed[-4:], "little")
            stretches.setdefault((gram, packed[:size]), []).append(packed[size:-4])
        keys = list(stretches)
        joined = list(map(b"".join, stretches.values()))
        n_members = np.array([len(m) // 16 for m in joined])
        members = np.frombuffer(b"".join(joined), np.int64).reshape(-1, 2)
        owner, tag, at = members[:, 0], members[:, 1] >> 32, members[:, 1] & 0xFFFFFFFF
        owners = np.minimum.reduceat(owner, np.cumsum(n_members) - n_members)
        counts = np.array([len(s) for _, s in keys]) - length + 1
        begins, first = np.cumsum(counts) - counts, np.repeat(owners, counts)
        # A gram with one stretch has equal strings only in the texts that share the stretch.
        group = np.unique([g for g, _ in keys], return_inverse=True)[1]
        several = np.bincount(group)[group] > 1
        if several.any():
            chosen = np.flatnonzero(several)
            found = _first_owners(group[chosen], [keys[i][1] for i in chosen], owners[chosen], length)
            first[np.repeat(several, counts)] = found
        low, high = np.minimum.reduceat(first, begins), np.maximum.reduceat(first, begins)
        of = np.repeat(np.arange(len(keys)), n_members)
        whole = np.flatnonzero(high[of] < owner)
        part = np.flatnonzero((low[of] < owner) & (high[of] >= owner))
        # Of the others, runs of strings that an earlier text has.
        n = counts[of[part]]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        gone = first[np.repeat(begins[of[part]], n) + place] < np.repeat(owner[part], n)
        starts = np.flatnonzero(gone & ((place == 0) | ~np.roll(gone, 1)))
        stops = np.flatnonzero(gone & ((place == np.repeat(n, n) - 1) | ~np.roll(gone, -1)))
        row = np.concatenate([whole, np.repeat(part, n)[starts]])
        start = at[row] + np.concatenate([np.zeros(len(whole), np.int64), place[starts]])
        end = at[row] + np.concatenate([counts[of[whole]], place[stops] + 1]) + length - 1
        columns = (owner[row], tag[row].astype(np.int32), start.astype(np.int32), end.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["owner", "tag", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            grams = batch.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on in the next batch
            if cut or (held and held[0].column("gram")[0].as_py() != grams[0]):
                yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]).to_pydict())
                held = []
            held.append(batch.slice(cut))
        if held:
            yield spans(pa.Table.from_batches(held).to_pydict())

    return compare


def find_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document's ``doc_id``, ``text_bytes``, and the ``spans`` (``start``, ``end``) that earlier documents have.

    A byte belongs to a span if a string of ``length`` bytes that covers it also
    starts in a document with a smaller ``doc_id``. Documents without an id come
    last, in an order given by their texts. A NULL text counts as empty; texts
    shorter than ``length`` keep all bytes. Rows that repeat an id don't remove
    anything from one another. Other columns are dropped.
    """
    text_hash = F.xxhash64("text")
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(text_hash, 3)
    text = F.coalesce(F.col("text"), F.lit(""))
    owned = docs.select("doc_id", text.alias("text")).withColumns(
        {"owner": F.coalesce("doc_id", unnamed), "tag": F.hash("text")}
    )
    # Of equal texts only the first is searched; all of the others goes.
    small = stored(owned.select("owner", "tag", F.substring(F.unhex(F.sha2("text", 256)), 1, 20).alias("digest"), F.octet_length("text").alias("size")), "texts")
    firsts = small.groupBy("digest").agg(F.min(F.struct("owner", "tag")).alias("first"))
    copies = small.join(firsts, "digest").where(f"owner > first.owner and size >= {length}")
    copies = copies.select("owner", "tag", F.lit(0).alias("start"), F.col("size").alias("end"))
    # The texts are exchanged once and read by the three joins below, as all of them take the same columns.
    texts = owned.repartition("owner")
    first = firsts.select(F.col("first.owner").alias("owner"), F.col("first.tag").alias("first_tag"))
    # Written as a difference, the tags don't become a join key, which would exchange the texts again.
    searched = texts.join(first, "owner").where("tag ^ first_tag = 0").select("doc_id", "text", "owner", "tag")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column("owner").to_numpy()
            for at, data, ends in _groups(batch):
                if len(data) >= length:
                    found = Stretches(data, ends, length)
                    gram = np.concatenate([found.after[found.has_after], found.before[found.has_before]])
                    which = np.concatenate([found.text[found.has_after], found.text[found.has_before]])
                    each = np.lexsort((gram, which))
                    gram, which = gram[each], which[each]
                    new = np.append(True, (gram[1:] != gram[:-1]) | (which[1:] != which[:-1]))  # once for each text
                    gram, which = gram[new], which[new]
                    yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(owners[at + which])], ["gram", "owner"])

    each = Window.partitionBy("gram")
    shared = (
        searched.mapInArrow(grams, "gram long, owner long")
        .withColumns({"low": F.min("owner").over(each), "high": F.max("owner").over(each)})
        .where("low < high")
        .groupBy("owner")
        .agg(F.collect_list("gram").alias("grams"))  # no more than the bytes of the text
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, tags = batch.column("owner").to_pylist(), batch.column("tag").to_pylist()
            for at, data, ends in _groups(batch):
                if len(data) < length:
                    continue
                all_here = Stretches(data, ends, length)
                wanted = batch.column("grams").slice(at, len(ends))
                # A gram may be wanted by some texts of the group and stand in others: both are told apart by text.
                mix = lambda g, w: g ^ w.astype(np.int64)  # a group has fewer than 2^24 texts
                of = np.repeat(np.arange(len(ends)), np.diff(wanted.offsets.to_numpy()))
                named = mix(wanted.flatten().to_numpy(), of)
                after, before = (np.isin(mix(x, all_here.text), named) for x in (all_here.after, all_here.before))
                hit, first, last = all_here.shared(after, before)
                begins, raw = ends - np.diff(ends, prepend=0), data.tobytes()
                # Each stretch is sent once, with the owner, and the tag and place, of every text that has it.
                found: dict[tuple[int, bytes], list[int]] = {}
                for g, w, a, b in zip(*(x[hit].tolist() for x in (all_here.gram, all_here.text, first, last))):
                    member = (owners[at + w], (tags[at + w] << 32) | (a - int(begins[w])))
                    found.setdefault((g, raw[a : b + length]), []).extend(member)
                # In one field, as the small parts of a row take more room than what they hold: text, members, size of the text.
                packed = [k[1] + array("q", members).tobytes() + len(k[1]).to_bytes(4, "little") for k, members in found.items()]
                columns = [pa.array([k[0] for k in found], pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "stretch"])

    schema = "gram long, stretch binary"
    met = searched.join(shared, "owner").mapInArrow(stretches, schema).repartition("gram").sortWithinPartitions("gram")
    spans = met.mapInArrow(_compare(length), "owner long, tag int, start int, end int").union(copies)
    listed = spans.groupBy("owner", F.col("tag").alias("of_tag")).agg(F.collect_set(F.struct("start", "end")).alias("found"))
    marked = texts.join(listed.groupBy("owner").agg(F.collect_list(F.struct("of_tag", "found")).alias("of_texts")), "owner", "left")
    own = F.flatten(F.transform(F.filter("of_texts", lambda x: x["of_tag"] == F.col("tag")), lambda x: x["found"]))
    return marked.select("doc_id", F.col("text").cast("binary").alias("text_bytes"), _merged(F.sort_array(own)).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted spans joined where they touch or overlap."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merge(batch: pa.Array) -> pa.Array:
        out = []
        for each in batch.to_pylist():
            joined: list[dict] = []
            for span in each or ():
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(span)
            out.append(joined)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return merge(spans)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document an earlier one has, and a digest of the rest."""
    found = find_repeats(read_table(spark, tables, "documents"))
    size, data = F.octet_length("text_bytes"), F.col("text_bytes")
    # What lies between the spans: each part runs from the end of one to the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(size))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.hex(F.substring(data, a + 1, b - a))), "")
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.unhex(kept), 256).alias("kept_sha256"),
    )
