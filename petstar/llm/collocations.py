"""Phrases whose words belong together: they occur far more often than their parts would by chance.

1. Every task counts words and word pairs by hash. A count is never too low, so whatever stays under the
   least count in all tasks together is rare for certain, and no phrase with it in needs counting.
   Longer phrases without a rare pair are then sifted in the same way.
2. Every task counts what is left, up to the longest phrases, and builds a count automaton of it in sorted order.
3. Automata are cut by ranges of the hash of a phrase's first two words; those of a range are united, adding counts.
4. Each phrase is scored at every cut, by looking up the counts of both parts in the automaton that holds them.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm import count_automaton
from petstar.llm.graph import stored
from petstar.llm.words import Words, byte_class, hash_words, mix, slices

#: Words of the longest phrases, their least number of occurrences, and how many are reported for a language.
LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
#: What no phrase runs across.
_BREAKS = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_SEPARATORS = _BREAKS | byte_class((0x09, 0x09), (0x20, 0x20))
#: Hashed counts of a task, as a power of two: they grow with the corpus up to the second number, which takes 256 MB of a task.
#: More of them let fewer rare phrases pass, which saves time but changes no result.
FILTER_BITS = 23, 27
#: Bytes of text, as a power of two, for each hashed count.
_TEXT_BITS = 7
_CHUNK_BITS = 16
#: Hashes counted at once, and chunks of counts handed on together.
_BLOCK = 1 << 15
_HANDED_ON = 64
#: Bytes of text whose phrases are counted at once: all known phrases are gone through for each part.
_PART_BYTES = 4 << 20
#: Words of the corpus for each range of phrases, which one task unites.
RANGE_WORDS = 10_000_000
#: Different phrases that a task keeps before it hands on an automaton.
_KEPT_PHRASES = 2_000_000
_RANKED_PARTS = 256
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(part: pa.RecordBatch, longest: int) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """The words of a batch (lang, text); whether each goes on in the next; for n = 1, 2 ... the hash of the n-gram at each word."""
    words = hash_words(part.column("text"), _SEPARATORS, lower=True)
    langs = part.column("lang").dictionary_encode()
    own = mix(np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64) + np.uint64(1))
    lang = np.repeat(own[langs.indices.to_numpy()], words.counts) if len(own) else np.empty(0, np.uint64)
    breaks = np.append(0, np.cumsum(_BREAKS[words.data]))
    goes_on = np.zeros(len(words.hashes), bool)
    goes_on[:-1] = breaks[words.start[1:]] == breaks[words.end[:-1]]
    last = words.first[1:] - 1
    goes_on[last[last >= 0]] = False
    found = [mix(words.hashes + lang)]
    for n in range(1, longest):
        longer = found[-1].copy()
        longer[:len(longer) - n] = mix(found[-1][:len(longer) - n] * _GOLDEN + words.hashes[n:])
        found.append(longer)
    return words, goes_on, found


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in ``sieve``."""
    place = hashes >> np.uint64(62 - len(sieve).bit_length())
    return (sieve[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _not_rare(goes_on: np.ndarray, hashes: list[np.ndarray], sieves: list[np.ndarray]) -> list[np.ndarray]:
    """For n = 1, 2 ... the words where an n-gram begins that is not known to be rare.

    The first of ``sieves`` tells rare words and pairs by their hash, the second longer n-grams.
    """
    found = []
    for n, hashed in enumerate(hashes, 1):
        if n > 2:
            # Both shorter ones in it must be frequent too.
            may = may & np.append(may[1:], False)[:len(may)]
        else:
            may = goes_on if n == 2 else np.ones(len(hashed), bool)
        if len(sieves) > (n > 2):
            may = may.copy()
            may[may] = _passes(sieves[n > 2], hashed[may])
        found.append(np.flatnonzero(may))
    return found


def _survey(docs: DataFrame, lengths: range, sieves: list[np.ndarray], least: int, bits: int) -> DataFrame:
    """Of each task, the number of words by lang, and chunks of hashed counts of n-grams, none above ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(sieves)

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts are cut down to ``least`` after each block, so small numbers hold them.
        counts, total = np.zeros(1 << bits, np.uint16 if least < _BLOCK else np.uint32), defaultdict(int)
        for part in (p for b in batches for p in slices(b, most=_PART_BYTES)):
            words, goes_on, hashes = _ngrams(part, lengths[-1])
            for lang, n in zip(part.column("lang").to_pylist(), words.counts.tolist()):
                total[lang] += n
            places = _not_rare(goes_on, hashes, shared.value)
            for n in lengths:
                cells = (hashes[n - 1][places[n - 1]] >> np.uint64(64 - bits)).astype(np.int64)
                for block in (cells[i:i + _BLOCK] for i in range(0, len(cells), _BLOCK)):
                    np.add.at(counts, block, counts.dtype.type(1))
                    counts[block] = np.minimum(counts[block], least)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64()),
                                          pa.nulls(len(total), pa.int32()), pa.nulls(len(total), pa.binary())], ["lang", "n", "chunk", "counts"])
        chunks = counts.reshape(-1, min(1 << _CHUNK_BITS, 1 << bits))
        full = np.flatnonzero(chunks.any(axis=1)).tolist()
        for some in (full[i:i + _HANDED_ON] for i in range(0, len(full), _HANDED_ON)):
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(some), pa.string()), pa.nulls(len(some), pa.int64()), pa.array(some, pa.int32()),
                pa.array([chunks[k].astype(np.min_scalar_type(least)).tobytes() for k in some], pa.binary())], ["lang", "n", "chunk", "counts"])

    return docs.mapInArrow(survey, "lang string, n long, chunk int, counts binary")


def _maybe_frequent(surveyed: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bit for each hash: whether words or pairs with it occur ``least`` times in all."""
    def add(table: pa.Table) -> pa.Table:
        total = 0
        for counts in table.column("counts"):
            total = total + np.frombuffer(counts.as_buffer(), np.min_scalar_type(least)).astype(np.uint64)
        return pa.table({"chunk": table.column("chunk")[:1], "often": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    often = np.zeros((1 << max(bits - _CHUNK_BITS, 0), 1 << min(bits, _CHUNK_BITS) - 3), np.uint8)
    chunks = surveyed.where("chunk is not null").select("chunk", "counts").groupBy("chunk").applyInArrow(add, "chunk int, often binary")
    for row in chunks.collect():
        often[row.chunk] = np.frombuffer(row.often, np.uint8)
    return often.ravel()


def _bits_for(rows: DataFrame) -> int:
    """Hashed counts that suit the amount of text, as a power of two."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(FILTER_BITS[0], (size >> _TEXT_BITS).bit_length()), FILTER_BITS[1])


def _range_of(phrase: count_automaton.Phrase, ranges: int) -> int:
    """The range of a phrase, whose first item is its lang: by the hash of that and the next two words."""
    return zlib.crc32(b" ".join(phrase[:3])) * ranges >> 32


def _count(docs: DataFrame, sieves: list[np.ndarray], longest: int, ranges: int) -> DataFrame:
    """Automata of the phrases of each task, cut by range; those that are surely rare are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(sieves)

    def automata(phrases: list, counts: np.ndarray) -> pa.RecordBatch:
        cut = defaultdict(list)
        for item in sorted(zip(phrases, counts.tolist())):
            cut[_range_of(item[0], ranges)].append(item)
        return pa.RecordBatch.from_arrays([pa.array(cut.keys(), pa.int32()), pa.array(
            [pickle.dumps(count_automaton.build(items)) for items in cut.values()], pa.binary())], ["range", "automaton"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, place, phrases = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []
        for part in (p for b in batches for p in slices(b, most=_PART_BYTES)):
            words, goes_on, hashes = _ngrams(part, longest)
            langs, data = part.column("lang").to_pylist(), words.data.tobytes()
            at = _not_rare(goes_on, hashes, shared.value)
            size = np.repeat(np.arange(longest), [len(x) for x in at])
            every = np.concatenate([h[x] for h, x in zip(hashes, at)]) + size.astype(np.uint64)
            at = np.concatenate(at)
            found, example, number = np.unique(every, return_index=True, return_counts=True)
            slot = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            old = known[slot] == found if len(known) else np.zeros(len(found), bool)
            np.add.at(counts, place[slot[old]], number[old])
            new = example[~old]
            text = words.text_of(at[new])
            begin, end = words.start[at[new]], words.end[at[new] + size[new]]
            # Only blanks and tabs stand between the words of a phrase.
            phrases += [(langs[t].encode(), *data[a:b].lower().split()) for t, a, b in zip(text.tolist(), begin.tolist(), end.tolist())]
            spot = np.searchsorted(known, found[~old])
            place = np.insert(place, spot, np.arange(len(counts), len(counts) + len(new)))
            counts = np.append(counts, number[~old])
            known = np.insert(known, spot, found[~old])
            if len(known) > _KEPT_PHRASES:
                yield automata(phrases, counts)
                known, counts, place, phrases = known[:0], counts[:0], place[:0], []
        if phrases:
            yield automata(phrases, counts)

    return docs.mapInArrow(count, "range int, automaton binary")


def _parts(automata: DataFrame, least: int) -> DataFrame:
    """lang, phrase, a, k, first and rest of every phrase of several words, cut after its first k words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for states in (pickle.loads(x.as_py()) for b in batches for x in b.column("automaton")):
            found = [(p, n, k) for p, n in count_automaton.phrases(states) if len(p) > 2 and n >= least for k in range(1, len(p) - 1)]
            yield pa.RecordBatch.from_arrays([
                pa.array([p[0].decode() for p, _, _ in found], pa.string()), pa.array([b" ".join(p[1:]).decode() for p, _, _ in found], pa.string()),
                pa.array([len(p) - 1 for p, _, _ in found], pa.int32()), pa.array([n for _, n, _ in found], pa.int64()),
                pa.array([k for _, _, k in found], pa.int32()), pa.array([b" ".join(p[1:k + 1]).decode() for p, _, k in found], pa.string()),
                pa.array([b" ".join(p[k + 1:]).decode() for p, _, k in found], pa.string())], ["lang", "phrase", "words", "a", "k", "first", "rest"])

    return automata.select("automaton").mapInArrow(cut, "lang string, phrase string, words int, a long, k int, first string, rest string")


def _look_up(automata: DataFrame, parts: DataFrame, ranges: int) -> DataFrame:
    """``parts`` (lang, part) with their counts, each range of them composed with its automaton."""
    head = F.concat_ws(" ", "lang", F.substring_index("part", " ", 2))
    asked = parts.withColumn("range", F.shiftright(F.crc32(head.cast("binary")) * ranges, 32).cast("int"))

    def answer(held: pa.Table, asked: pa.Table) -> pa.Table:
        phrases = sorted((lang.encode(), *part.encode().split(b" ")) for lang, part in zip(
            asked.column("lang").to_pylist(), asked.column("part").to_pylist()))
        counts = list(count_automaton.compose(phrases, pickle.loads(held.column("automaton")[0].as_py()))) if held.num_rows else [0] * len(phrases)
        return pa.table({"lang": pa.array([p[0].decode() for p in phrases], pa.string()),
                         "part": pa.array([b" ".join(p[1:]).decode() for p in phrases], pa.string()), "count": pa.array(counts, pa.int64())})

    return automata.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(answer, "lang string, part string, count long")


def _score() -> Column:
    """1000 times how often the phrase occurs against chance, rounded down; the products pass 64 bits."""
    return F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * n DIV (CAST(l AS DECIMAL(38, 0)) * r)")


def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP,
                      filter_bits: int | None = None, range_words: int = RANGE_WORDS) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text), highest score first.

    A phrase has 2 to ``longest`` words, without case, between blanks or tabs, none of ``.,;:!?`` or line ends among
    them, and occurs ``least`` times or more (a). It is cut in two where that makes its score lowest (the first such
    place); l and r are the counts of both parts, n that of all words, and the score is floor(1000 * a * n / (l * r)).
    A phrase that only occurs within one longer phrase is left out. Ties go by a, then by the phrase's
    bytes. A null lang is ``und``; null and empty texts have no words; repeated rows count again.
    ``filter_bits`` (3 or more) suits the amount of text unless given.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    filter_bits = filter_bits or _bits_for(rows)
    surveyed = stored(_survey(rows, range(1, 3), [], least, filter_bits), "survey")
    words = surveyed.where("chunk is null").groupBy("lang").agg(F.sum("n").alias("n"))
    ranges = 1 + (words.agg(F.sum("n")).first()[0] or 0) // range_words
    sieves = [_maybe_frequent(surveyed, least, filter_bits)]
    if longest > 2:
        sieves.append(_maybe_frequent(_survey(rows, range(3, longest + 1), sieves, least, filter_bits), least, filter_bits))
    counted = _count(rows, sieves, longest, ranges)

    def unite(table: pa.Table) -> pa.Table:
        united = count_automaton.union((pickle.loads(x.as_py()) for x in table.column("automaton")), least)
        return pa.table({"range": table.column("range")[:1], "automaton": pa.array([pickle.dumps(united)], pa.binary())})

    automata = stored(counted.groupBy("range").applyInArrow(unite, "range int, automaton binary"), "automata")
    cuts = stored(_parts(automata, least), "cuts")
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    counts = stored(_look_up(automata, parts, ranges), "parts")
    whole = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("count").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("part").alias("rest"), F.col("count").alias("r")), ["lang", "rest"]).join(words, "lang")
    # A phrase always within a longer one is as common as that without its last or first word.
    inside = whole.where("words > 2 and k = words - 1 and l = a").select("lang", F.col("first").alias("phrase")).union(
        whole.where("words > 2 and k = 1 and r = a").select("lang", F.col("rest").alias("phrase")))
    scored = whole.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(_score().alias("score"), "k", "l", "r")).alias("cut"))
    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    # Ranked in parts first, so that no task gets all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))).orderBy(*order)
    left = scored.join(inside, ["lang", "phrase"], "left_anti").withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = Window.partitionBy("lang").orderBy(*order)
    return left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
