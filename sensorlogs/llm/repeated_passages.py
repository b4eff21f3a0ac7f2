"""Removes passages that already stand in an earlier document, or earlier in the same one.

A passage is ``length`` equal bytes. Each such string picks one short piece of itself, the
one with the smallest hash, so equal strings pick equal pieces. Neighbouring strings that
share their piece are judged together, in two parts; all strings of a part contain one core,
the bytes common to them, and can only repeat where that core does. Where their joint
surroundings are equal too, all but the first occurrence are repeats. What remains,
surroundings that differ at their edges, goes through suffix arrays of bounded blocks, with
one symbol in place of each core. A core whose surroundings reach into another block has its
strings merged over all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package
from sensorlogs.store import stored

LENGTH = 100
PIECE = 16  # a power of two
#: Strings of one text that are hashed at a time, and bytes of one suffix array.
STRINGS, BLOCK = 1 << 19, 1 << 18
PLACES = "array<struct<lo:int,hi:int,core:int,piece:long,around:long>>"


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in sorted order, in linear time.

    Suffixes are first grouped by their longest Lyndon prefix. Groups are taken from the
    largest down; each extends the suffixes that its members' previous-smaller pointers name,
    which move to new groups right behind their old ones. The final groups are then filled
    from the smallest suffix up."""
    n = len(text)
    first: dict[int, list[int]] = defaultdict(list)
    for i, c in enumerate(text):
        first[c].append(i)
    members = [first[c] for c in sorted(first)]
    group = [0] * n
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    below = list(range(-1, len(members) - 1))  # the next smaller group
    above = [*range(1, len(members)), -1]
    done = [False] * len(members)
    smaller = [-1] * n
    order = []
    g = len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]  # others have moved on
        done[g] = True
        order.append(own)
        times: dict[int, int] = defaultdict(int)
        for i in own:
            j = i - 1
            while j >= 0 and done[group[j]]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] += 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, k in times.items():
            moves[group[j], -k].append(j)
        for (old, _), moved in sorted(moves.items()):  # more repeats sort higher, so they go first
            new = len(members)
            members.append(sorted(moved))
            done.append(False)
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
            for j in moved:
                group[j] = new
        g = below[g]
    free = [0] * len(members)
    at = 0
    for own in reversed(order):
        if own:
            free[group[own[0]]] = at
            at += len(own)
    out = [-1] * n
    placed = [False] * n
    for k in range(-1, n):
        j = (out[k] if k >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            out[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return out


def core_step(length: int) -> int:
    """Strings judged together start within this many bytes, so all contain the same core."""
    return -(-(length - PIECE + 1) // 2)


def places(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last start of neighbouring strings with the same core, and where it starts."""
    width = length - PIECE + 1
    part = core_step(length)
    for start in range(0, len(text) - length + 1, STRINGS):
        h = np.frombuffer(text, np.uint8, min(STRINGS + length - 1, len(text) - start), start).astype(np.uint64) + np.uint64(1)
        k = 1
        while k < PIECE:
            h *= np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            h = h[:-k] * np.uint64(0xBF58476D1CE4E5B9) + h[k:]
            k *= 2
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        least, at, k = h, np.arange(len(h), dtype=np.int32), 1
        while k < width:
            step = min(k, width - k)
            a, b = least[:-step], least[step:]
            at = np.where(b < a, at[step:], at[:-step])
            least = np.minimum(a, b)
            k += step
        core = at - (at - np.arange(len(at), dtype=np.int32)) // part * part
        edges = np.flatnonzero(np.diff(core)) + 1
        lo = np.concatenate(([0], edges))
        yield lo + start, np.concatenate((edges, [len(at)])) - 1 + start, core[lo] + start


def _with_places(docs: DataFrame, length: int) -> DataFrame:
    @F.arrow_udf(PLACES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import xxhash
        kind = pa.struct([("lo", pa.int32()), ("hi", pa.int32()), ("core", pa.int32()), ("piece", pa.int64()), ("around", pa.int64())])
        size = length - core_step(length) + 1
        for texts in batches:
            ends, parts = [0], []
            for t in texts:
                text, n = (t.as_py() or "").encode(), 0
                for lo, hi, core in places(text, length):
                    piece, around = (np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                                                  zip(begin.tolist(), end.tolist())), np.uint64, len(lo))
                                     for begin, end in ((core, core + size), (lo, hi + length)))
                    parts.append(pa.StructArray.from_arrays(
                        [pa.array(lo, pa.int32()), pa.array(hi, pa.int32()), pa.array(core, pa.int32()),
                         pa.array(piece.view(np.int64)), pa.array(around.view(np.int64))],
                        fields=list(kind)))
                    n += len(lo)
                ends.append(ends[-1] + n)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(parts) if parts else pa.array([], kind))

    return docs.select("id", "version", F.explode(find("text")).alias("p")).select("id", "version", "p.*")


def longest_start(texts: list[bytes]) -> int:
    """Length of the longest start that two of ``texts`` have in common."""
    texts, best = sorted(texts), 0
    for a, b in zip(texts, texts[1:]):
        while best < min(len(a), len(b)) and a[:best + 1] == b[:best + 1]:
            best += 1
    return best


def rows_to_sort(pieces: list[int], texts: list[bytes], cores: list[int], size: int, length: int) -> list[int]:
    """Rows of a batch, sorted by piece, that may share a string of ``length`` with another.
    On both sides of their core, enough bytes must agree. The first and last piece may go on in
    other batches, so their rows always stay."""
    out, start = [], 0
    for end in range(1, len(pieces) + 1):
        if end < len(pieces) and pieces[end] == pieces[start]:
            continue
        rows = range(start, end)
        if start == 0 or end == len(pieces) or (
                longest_start([texts[i][:cores[i]][::-1] for i in rows]) + size
                + longest_start([texts[i][cores[i] + size:] for i in rows]) >= length):
            out += rows
        start = end
    return out


def _equal_strings(rows: DataFrame, length: int) -> DataFrame:
    """``id, version, start, last, digest`` of strings in ``rows`` (``id, version, lo, core,
    piece, bytes``, sorted by piece), by suffix arrays over blocks of rows. Without a digest,
    the strings from ``start`` to ``last`` are known to repeat. With one, it is the first of
    its kind in its block, and other blocks may hold more."""
    size = length - core_step(length) + 1

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        for batch in batches:
            texts, pieces, row = batch.column("bytes").to_pylist(), batch.column("piece").to_pylist(), 0
            cores = np.subtract(batch.column("core"), batch.column("lo")).tolist()
            few = rows_to_sort(pieces, texts, cores, size, length)
            batch = batch.take(pa.array(few, pa.int64()))
            texts, pieces, cores = ([x[i] for i in few] for x in (texts, pieces, cores))
            while row < len(texts):
                first_row, joined, owner, begin, symbol = row, [], [], [], 257
                while row < len(texts) and len(joined) < BLOCK:
                    symbol += row > first_row and pieces[row] != pieces[row - 1]
                    text, core = texts[row], cores[row]
                    begin.append(len(joined))
                    joined += [*(b + 1 for b in text[:core]), symbol, *(b + 1 for b in text[core + size:]), 0]
                    owner += [row] * (len(joined) - len(owner))
                    row += 1
                equal, last = [], None
                for s in suffix_array(joined):
                    offset = s - begin[owner[s] - first_row]
                    string = texts[owner[s]][offset:offset + length]
                    if len(string) < length:
                        continue
                    if string != last:
                        equal.append([])
                        last = string
                    equal[-1].append(s)
                shared = pieces[first_row], pieces[row - 1]  # these may go on in other blocks
                again, firsts, digests = [], [], []
                for same in equal:
                    least = min(same)
                    again += [s for s in same if s != least]
                    k = owner[least]
                    if pieces[k] in shared:
                        offset = least - begin[k - first_row]
                        firsts.append(least)
                        digests.append(xxhash.xxh3_128_digest(texts[k][offset:offset + length]))
                again = np.sort(np.array(again, np.int64))
                cut = np.flatnonzero(np.diff(again) > 1)
                starts = np.concatenate((again[:1], again[cut + 1], np.array(firsts, np.int64)))
                lasts = np.concatenate((again[cut], again[-1:], np.array(firsts, np.int64)))
                taken = np.array(owner, np.int64)[starts]
                found = batch.select(["id", "version", "lo"]).take(pa.array(taken))
                shift = np.asarray(found.column("lo")) - np.array(begin, np.int64)[taken - first_row]
                digests = [None] * (len(starts) - len(firsts)) + digests
                yield pa.RecordBatch.from_arrays(
                    [found.column("id"), found.column("version"), pa.array(starts + shift, pa.int32()),
                     pa.array(lasts + shift, pa.int32()), pa.array(digests, pa.binary())],
                    ["id", "version", "start", "last", "digest"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sort_blocks, f"id {kind}, version long, start int, last int, digest binary")


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, version, lo, until``: byte ranges of ``docs`` (``id, version, text``) made up of
    strings that occur earlier. Ranges may overlap."""
    found = stored(_with_places(docs, length), "places")
    shared = stored(found.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-pieces")
    members = stored(found.join(shared, "piece"), "places-of-shared-pieces")
    first = stored(members.groupBy("piece", "around")
                   .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version", "lo", "hi", "core")).alias("first")),
                   "first-places")
    later = (members.join(first.where("n > 1").select("piece", "around", "first"), ["piece", "around"])
             .where(F.struct("id", "version", "lo", "hi", "core") > F.col("first"))
             .select("id", "version", "lo", (F.col("hi") + length).alias("until")))
    mixed = first.groupBy("piece").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("piece")
    wanted = (first.join(mixed, "piece").select("first.*", "piece", "around").groupBy("id", "version")
              .agg(F.collect_list(F.struct("piece", "around", "lo", "hi", "core")).alias("wanted")))
    texts = docs.select(F.col("id").alias("i"), F.col("version").alias("v"), "text").join(
        wanted, F.col("i").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version")))
    pieces = (texts.select("id", "version", F.encode("text", "UTF-8").alias("all"), F.explode("wanted").alias("w"))
              .select("id", "version", "w.*", F.expr(f"substring(all, w.lo + 1, w.hi - w.lo + {length})").alias("bytes"))
              .dropDuplicates(["piece", "around"]))
    dealt = pieces.repartitionByRange("piece", "around").sortWithinPartitions("piece", "id", "version", "lo")
    strings = stored(_equal_strings(dealt.select("id", "version", "lo", "core", "piece", "bytes"), length), "strings-at-edges")
    where = F.struct("id", "version", "start")
    least = (strings.where("digest is not null").groupBy("digest")
             .agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("first")).where("n > 1").drop("n"))
    again = strings.join(least, "digest").where(where > F.col("first")).select("id", "version", "start", "last")
    edges = strings.where("digest is null").select("id", "version", "start", "last").union(again)
    return later.union(edges.select("id", "version", "start", F.col("last") + length))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, n_bytes, spans, kept`` for each row: the removed byte ranges (``lo, until``) and
    the remaining bytes, joined.

    Every byte goes that lies in a string of ``length`` bytes which starts earlier too, in a
    smaller id or before it in the same text; strings are judged on the input. Null texts
    count as empty. A null id is smaller than all others. Rows that share both id and text
    are one document listed again and get equal results; different texts of one id are
    ordered by their hash. Other columns are left out."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Texts of one id are told apart by their hash. Other texts do without, so that less is shuffled.
    text_hash = F.xxhash64("text")
    several = stored(docs.groupBy("id").agg(F.min(text_hash).alias("lo"), F.max(text_hash).alias("hi")).where("lo < hi")
                     .select(F.col("id").alias("of"), F.lit(True).alias("several")), "ids-of-several-texts")
    version = F.when(F.col("several"), text_hash).otherwise(F.lit(0))
    docs = docs.join(several, docs["id"].eqNullSafe(several["of"]), "left").select("id", "text", version.alias("version"))
    # Of equal texts only the first takes part; the others are repeated as a whole.
    size = F.octet_length("text")
    sized = docs.select("id", "version", text_hash.alias("hash"), size.alias("size"), F.crc32("text").alias("sum"))
    equal = (sized.groupBy("hash", "size", "sum").agg(F.min(F.struct("id")).alias("first"), F.max(F.struct("id")).alias("last"))
             .where("first < last").select("hash", "size", "sum", "first"))
    copies = stored(sized.join(equal, ["hash", "size", "sum"]).where(F.struct("id") > F.col("first"))
                    .select("id", "version", "size").distinct(), "copied-texts")
    same = docs["id"].eqNullSafe(copies["id"]) & (docs["version"] == copies["version"])
    whole = copies.where(F.col("size") >= length).select("id", "version", F.lit(0).alias("lo"), F.col("size").alias("until"))
    ranges = repeats(docs.join(copies, same, "left_anti"), length).union(whole).groupBy("id", "version").agg(F.collect_set(F.struct("lo", "until")).alias("ranges"))

    @F.arrow_udf("struct<spans:array<struct<lo:int,until:int>>,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, ranges in zip(texts, found):
            text, spans, kept, at = t.as_py().encode(), [], [], 0
            for lo, until in sorted((r["lo"], r["until"]) for r in ranges.as_py() or ()):
                if spans and lo <= spans[-1]["until"]:
                    spans[-1]["until"] = max(until, spans[-1]["until"])
                else:
                    spans.append({"lo": lo, "until": until})
            for s in spans:
                kept.append(text[at:s["lo"]])
                at = s["until"]
            out.append({"spans": spans, "kept": b"".join([*kept, text[at:]])})
        span = pa.struct([("lo", pa.int32()), ("until", pa.int32())])
        return pa.array(out, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    same = F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.version") == F.col("r.version"))
    joined = docs.alias("d").join(ranges.alias("r"), same, "left").select("d.id", "text", "ranges")
    return joined.select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "ranges").alias("c")).select(
        "id", "n_bytes", "c.*")
