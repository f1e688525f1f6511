"""Phrases whose words stand together more often than their parts lead one to expect."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table, text_of
from talentsieve.session import materialize

#: Words of the longest phrase, least occurrences, and the share of them (in hundredths) that a longer phrase must hold to replace it.
LONGEST, LEAST, ABSORBED = 3, 10, 50
#: Phrases returned for each language.
TOP = 2_000
#: Ids on a side of a tile, and occurrences from which a tile is counted by direct address.
SIDE, DENSE = 512, 1 << 14
#: Words counted at once, and phrases sent to Spark at once.
WORDS_AT_ONCE, PHRASES_AT_ONCE = 1 << 19, 1 << 15
#: Bits of the filter that tells rare phrases; more phrases than it can tell apart only make it let more through.
FILTER_BITS, BITMAP_BITS = 1 << 26, 32_768
#: Upper case to lower case, and everything that ends a piece to a byte that UTF-8 never uses.
LETTERS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\v\f\r", bytes(range(97, 123)) + b"\xff" * 10)
END = b"\xff"


class Vocabulary(dict):
    """Numbers words in the order in which they turn up; the end of a piece has number -1."""

    def __init__(self):
        super().__init__({END: -1})
        self.next = count().__next__

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.next()
        return number


def pieces(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case, with ``END`` between its pieces."""
    return text.translate(LETTERS).replace(END, b" \xff ").split()


def by_frequency(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same ids numbered by falling count, and for each new number the old one. Negative ids stay."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order) + 1, dtype=np.int64)
    rank[order], rank[-1] = np.arange(len(order)), -1
    return rank[np.maximum(ids, -1)], order


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of ids: the left ones, the right ones, their counts, and the pair of each position.

    Both ids are numbered by falling frequency, so a few tiles of ``SIDE`` by
    ``SIDE`` pairs hold most occurrences. These are counted by direct address;
    those in sparse tiles are sorted.
    """
    across = int(right.max(initial=0)) // SIDE + 1
    tile = left // SIDE * across + right // SIDE
    sizes = np.bincount(tile, minlength=1)
    dense = np.flatnonzero(sizes >= DENSE)
    group = np.full(len(sizes), len(dense), dtype=np.uint16 if len(dense) < 1 << 16 else np.int64)
    group[dense] = np.arange(len(dense))
    order = np.argsort(group[tile], kind="stable")
    found, numbers, seen = [], np.empty(len(left), dtype=np.int64), 0
    edges = np.append(0, np.cumsum(sizes[dense]))
    for number, start, end in zip(dense, edges, edges[1:]):
        at = order[start:end]
        cells = left[at] % SIDE * SIDE + right[at] % SIDE
        times = np.bincount(cells, minlength=SIDE * SIDE)
        used = np.flatnonzero(times)
        place = np.zeros(SIDE * SIDE, dtype=np.int64)
        place[used] = np.arange(seen, seen + len(used))
        numbers[at] = place[cells]
        found.append((number // across * SIDE + used // SIDE, number % across * SIDE + used % SIDE, times[used]))
        seen += len(used)
    rest = order[edges[-1]:]
    keys, place, times = np.unique(left[rest] << 32 | right[rest], return_inverse=True, return_counts=True)
    numbers[rest] = place + seen
    found.append((keys >> 32, keys & 0xFFFFFFFF, times))
    return *(np.concatenate(part) for part in zip(*found)), numbers


def phrases_of(words: list[bytes], length: int, known) -> tuple[pa.Array, np.ndarray]:
    """The different phrases of ``length`` words in a stretch of words, and their counts.

    ``known`` tells of phrases (an Arrow array) which may be frequent. Shorter
    phrases that aren't can't begin or end a frequent one, so they are left out on
    the way; the others are numbered by frequency again, as left ids of the next length.
    """
    vocabulary = Vocabulary()
    ids = np.fromiter(map(vocabulary.__getitem__, words), dtype=np.int64, count=len(words))
    names = pa.array([*vocabulary][1:], pa.binary()).cast(pa.string())
    counts = np.bincount(ids[ids >= 0], minlength=len(names))
    ids, order = by_frequency(ids, counts)
    names, counts = names.take(pa.array(order)), counts[order]
    units, unit_names = ids, names
    for size in range(2, length + 1):
        if size == 2:
            good = known(1, names)
            ids = units = np.where(np.append(good, False)[ids], ids, -1)
        else:
            units = np.where(np.append(known(size - 1, unit_names), False)[units], units, -1)
        left, right = units[:-1], ids[size - 1:]
        at = np.flatnonzero((left[:len(right)] >= 0) & (right >= 0))
        a, b, counts, numbers = count_pairs(left[at], right[at])
        numbers, order = by_frequency(numbers, counts)
        a, b, counts = a[order], b[order], counts[order]
        unit_names = pc.binary_join_element_wise(unit_names.take(pa.array(a)), names.take(pa.array(b)), " ")
        units = np.full(len(left), -1, dtype=np.int64)
        units[at] = numbers
    return unit_names, counts


def frequent_filter(frequent: DataFrame) -> np.ndarray:
    """Bits that are set for the hash of every row's ``lang`` and ``phrase``; its size doesn't grow with the table."""
    bit = frequent.select((F.xxhash64("lang", "phrase").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit"))
    maps = bit.groupBy(F.bitmap_bucket_number("bit").alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.toLocalIterator():
        start = (row.map - 1) * BITMAP_BITS // 8
        bits[start:start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def count_phrases(documents: DataFrame, length: int, filters: list) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of ``length`` words, except such as hold a rare shorter one.

    ``filters`` are broadcast :func:`frequent_filter` results of the shorter lengths.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in stretches(batch):
                def known(size: int, phrases: pa.Array) -> np.ndarray:
                    bits = filters[size - 1].value
                    seed = xxhash.xxh64_intdigest(lang, 42)
                    at = np.fromiter((xxhash.xxh64_intdigest(p, seed) & FILTER_BITS - 1 for p in phrases.cast(pa.binary()).to_pylist()), np.int64, len(phrases))
                    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)

                names, times = phrases_of(words, length, known)
                langs = pa.array([lang.decode()] * PHRASES_AT_ONCE)
                for start in range(0, len(names), PHRASES_AT_ONCE):
                    part = names.slice(start, PHRASES_AT_ONCE)
                    yield pa.RecordBatch.from_arrays([langs[:len(part)], part, pa.array(times[start:start + PHRASES_AT_ONCE], pa.int64())], names=["lang", "phrase", "n"])

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), text_of("text"))
    return texts.mapInArrow(counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def stretches(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[bytes]]]:
    """Words of whole texts of one language, about ``WORDS_AT_ONCE`` at a time."""
    held: dict[bytes, list[bytes]] = {}
    for lang, text in zip(*(column.cast(pa.large_binary()) for column in batch.columns)):
        words = held.setdefault(lang.as_py(), [])
        words += pieces(text.as_py())
        words.append(END)
        if len(words) >= WORDS_AT_ONCE:
            yield lang.as_py(), held.pop(lang.as_py())
    yield from held.items()


def score_candidates(phrases: DataFrame, longest: int = LONGEST, absorbed: int = ABSORBED) -> DataFrame:
    """Frequent phrases of two words or more with ``l``, ``r`` and ``score`` of their weakest cut, less those that a longer one absorbs.

    ``phrases`` has ``lang``, ``phrase``, ``size`` and ``n`` of all frequent phrases, words included.
    """
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1").withColumn("words", words)
    cuts = [F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), F.array_join(F.slice("words", 1, k), " ").alias("first"), F.array_join(F.slice("words", k + 1, longest), " ").alias("rest"))) for k in range(1, longest)]
    cut = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(F.array(*cuts))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cut = cut.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Products of counts can pass 64 bits.
    scored = cut.withColumn("score", F.expr("1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    scored = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("s"))

    def inside(size: int) -> Column:
        """All phrases of ``size`` words in a longer one."""
        starts = F.sequence(F.lit(1), F.col("size") - size + 1)
        return F.when(F.col("size") > size, F.transform(starts, lambda at: F.array_join(F.slice("words", at, size), " ")))

    scored = scored.select("lang", "phrase", "s.a", "s.l", "s.r", "s.score")
    if longest < 3:
        return scored
    within = F.flatten(F.array_compact(F.array(*map(inside, range(2, longest)))))
    within = longer.where("size > 2").select("lang", F.explode(within).alias("phrase"), "n")
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    scored = scored.join(within, ["lang", "phrase"], "left")
    return scored.where(F.col("most").isNull() | (100 * F.col("most") < absorbed * F.col("a"))).drop("most")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, absorbed: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase of up to ``longest`` words that stands ``least`` times or more is cut
    in two where the parts predict it best: its ``score`` is a million times
    a * a / (l * r), rounded down, with a, l and r the occurrences of the phrase
    and of both parts. Phrases inside a longer one that accounts for ``absorbed``
    hundredths of their occurrences are left out. A null ``lang`` counts as
    ``und`` and a null text as empty; languages without a frequent phrase give no
    rows. Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.
    """
    spark = documents.sparkSession
    words = materialize(count_phrases(documents, 1, []), "words")
    levels, filters = [words.where(F.col("n") >= least).withColumn("size", F.lit(1))], []
    for size in range(2, longest + 1):
        filters.append(spark.sparkContext.broadcast(frequent_filter(levels[-1])))
        found = count_phrases(documents, size, filters).where(F.col("n") >= least)
        levels.append(materialize(found.withColumn("size", F.lit(size)), "phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    for sent in filters:
        sent.unpersist()
    scored = score_candidates(phrases, longest, absorbed)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
