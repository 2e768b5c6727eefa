"""Find benchmark questions in documents, also when their numbers, names and units were changed.

Texts are canonicalised: a number, a name or a unit becomes a typed placeholder
and its value is set aside. Windows of five template words of the questions are
joined with those of the documents by hash. A document holds a question when at
least four fifths of the question's windows are found and, along every aligned
stretch, one value of the question always stands where one value of the
document does.

The question says where its names are: at capitalised words. One that opens a
sentence may be a name or a plain word, so its windows are hashed under both
readings. A copy may write names in any case, so each window of a document is
hashed once for every arrangement of names that the questions' windows have.

Only windows that can match are shuffled: the benchmark's window hashes are
first folded into a bitmap of fixed size, which each task holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.llm.common import table, text_key
from mediamart.sources.sinks import store

WINDOW = 5
#: Bits of the bitmap that screens document windows: half a megabyte whatever the benchmark's size.
SCREEN_SHIFT = 22
SCREEN_BITS = 1 << SCREEN_SHIFT

NUMBER_WORDS = frozenset(
    b"one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    b"nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
UNITS = frozenset(
    b"mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw mwh kwh "
    b"v a k c f % percent inches feet yards miles grams kilograms pounds ounces liters litres gallons seconds minutes "
    b"hours days weeks months years meters metres kilometers kilometres centimeters degrees dollars euros cents usd eur "
    b"gbp mph kmh".split()
)
#: Words that open sentences and hold them together; written small or at the beginning of a sentence, they name nobody.
FUNCTION_WORDS = frozenset(
    b"a an the this that these those i you he she it we they his her its their our my your who whose whom what which when "
    b"where why how if in on at of for from to by with and or but as than is are was were be been has have had do does did "
    b"not no so there then after before during each every all some any".split()
)
_PLACEHOLDERS = UNITS | NUMBER_WORDS
_EDGES = b".,!?;:\"'()[]{}"
_NUMBER = re.compile(rb"[+\-$]?(?:\d[\d.,:/]*)(%|[a-z]{1,3})?")
_SENTENCE_END = (b".", b"!", b"?", b":")
_NUMBER_CODE, _NAME_CODE, _UNIT_CODE = 1, 2, 3
#: What is known of a word besides its code.
_ENDS, _CAPITAL, _SHOUTED, _FUNCTION = 1, 2, 4, 8
_CODE = (1 << 60) - 1
#: Words a task remembers before it starts afresh.
_REMEMBERED = 500_000
#: One odd factor for each place of a window; a window's hash is the sum of its codes times these.
_FACTORS = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64))
#: Windows of a text that are hashed at once, which bounds the memory a long text takes.
_STRETCH = 1 << 13
#: Hashes that the first look tells apart.
_FIRST_LOOK = 1 << 18

Window = tuple[int, int, int, list[str], list[bool]]


class Templates(dict):
    """Maps a word to its template code, a placeholder below 4 or a hash of 60 bits; the four bits above tell what else is known of it."""

    def __missing__(self, word: bytes) -> int:
        if word.isalpha() and word.islower() and word not in _PLACEHOLDERS:
            known = self[word] = xxhash.xxh64_intdigest(word) & _CODE | 4 | (_FUNCTION << 60 if word in FUNCTION_WORDS else 0)
            return known
        core = word.strip(_EDGES).decode("utf-8", "replace")
        lower = core.lower().encode()
        if lower in NUMBER_WORDS or _NUMBER.fullmatch(lower):
            code = _NUMBER_CODE
        elif lower in UNITS and len(lower) > 1:
            code = _UNIT_CODE
        else:
            code = xxhash.xxh64_intdigest(lower or word) & _CODE | 4
        marks = _ENDS * word.endswith(_SENTENCE_END) | _FUNCTION * (lower in FUNCTION_WORDS)
        if core[:1].isupper() and len(core) > 1:
            marks |= _CAPITAL | _SHOUTED * core.isupper()
        known = self[word] = marks << 60 | code
        return known

    def read(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Words, their codes, what else is known of them, and which of them begin a sentence."""
        if len(self) > _REMEMBERED:
            self.clear()
        words = text.split()
        known = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        marks = (known >> np.uint64(60)).astype(np.uint8)
        begins = np.ones(len(words), bool)
        begins[1:] = marks[:-1] & _ENDS > 0
        return words, known & np.uint64(_CODE), marks, begins


def _value(word: bytes) -> str:
    return word.strip(_EDGES).decode("utf-8", "replace").lower()


def _asked_windows() -> Callable[[bytes], Iterator[Window]]:
    """Reads a question's windows; those with words that may be names or not come once for each reading."""
    templates = Templates()

    def read(text: bytes) -> Iterator[Window]:
        words, codes, marks, begins = templates.read(text)
        values = [_value(word) for word in words]
        titled = (codes > 3) & (marks & (_CAPITAL | _SHOUTED) == _CAPITAL)
        function = marks & _FUNCTION > 0
        names = {values[i] for i in np.flatnonzero(titled & ~begins & ~function)}
        sure = [bool(t) and value in names for t, value in zip(titled, values, strict=True)]
        unsure = titled & ~(begins & function) & ~np.asarray(sure, bool)
        for at in range(len(words) - WINDOW + 1):
            inside = range(at, at + WINDOW)
            for named in product(*((False, True) if unsure[i] else (sure[i],) for i in inside)):
                own = [_NAME_CODE if name else int(codes[i]) for i, name in zip(inside, named, strict=True)]
                if max(own) > 3:
                    window = int((np.array(own, np.uint64) * _FACTORS).sum().view(np.int64))
                    slots = [i for i, code in zip(inside, own, strict=True) if code < 4]
                    arrangement = sum(name << k for k, name in enumerate(named))
                    yield window, at, arrangement, [values[i] for i in slots], [bool(unsure[i]) for i in slots]

    return read


def _held_windows(screen: np.ndarray, arrangements: list[int]) -> Callable[[], Callable[[bytes], Iterator[Window]]]:
    """Reads the windows of a document that pass the screen under one of the arrangements of names.

    Any word but a number, a unit or a function word may be a name. A window
    with a single plain word would match too much that way: its names must be
    capitalised.
    """
    # One byte for each of a hash's lowest bits, small enough for a core's cache, spares most looks at the bitmap.
    first = np.unpackbits(screen, bitorder="little").reshape(-1, _FIRST_LOOK).any(0)
    named = np.array([[a >> k & 1 for k in range(WINDOW)] for a in arrangements], bool).reshape(-1, WINDOW)
    # Each arrangement's hashes follow from those with one name less.
    steps = sorted({a & ((1 << k) - 1) for a in arrangements for k in range(1, WINDOW + 1)} - {0})
    row_of = {0: 0} | {names: row for row, names in enumerate(steps, 1)}
    used = np.array([row_of[a] for a in arrangements], np.int64)

    def passes(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(SCREEN_BITS - 1)
        return (screen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def hashes_of(places: np.ndarray) -> np.ndarray:
        """Hashes of all windows, a row for each arrangement."""
        changes = (np.uint64(_NAME_CODE) - places) * _FACTORS[:, None]
        hashes = np.empty((len(row_of), places.shape[1]), np.uint64)
        np.sum(places * _FACTORS[:, None], 0, out=hashes[0])
        for row, names in enumerate(steps, 1):
            last = names.bit_length() - 1
            np.add(hashes[row_of[names ^ 1 << last]], changes[last], out=hashes[row])
        return hashes if len(used) == len(hashes) else hashes[used]

    def start() -> Callable[[bytes], Iterator[Window]]:
        templates = Templates()

        def read(text: bytes) -> Iterator[Window]:
            words, codes, marks, begins = templates.read(text)
            capital = marks & _CAPITAL > 0
            shown = capital & (marks & _SHOUTED == 0) & ~begins
            nameless = (codes < 4) | ((marks & _FUNCTION > 0) & ~shown)
            for begin in range(0, len(words) - WINDOW + 1, _STRETCH):
                part = codes[begin : begin + _STRETCH + WINDOW - 1]
                count = len(part) - WINDOW + 1
                hashes = hashes_of(np.stack([part[k : k + count] for k in range(WINDOW)]))
                maybe = np.flatnonzero(first.take((hashes & np.uint64(_FIRST_LOOK - 1)).view(np.int64)))
                found = hashes.reshape(-1)[maybe]
                sure = passes(found)
                sure[sure] = passes(found[sure] >> np.uint64(SCREEN_SHIFT))
                found, (which, at) = found[sure], np.divmod(maybe[sure], count)
                at += begin
                inside = at[:, None] + np.arange(WINDOW)
                name = named[which]
                plain = ((codes[inside] > 3) & ~name).sum(1)
                usable = ~(name & nameless[inside]).any(1) & (plain > 0)
                usable &= (plain > 1) | ~(name & ~capital[inside]).any(1)
                for i in np.flatnonzero(usable).tolist():
                    slots = [j for j, n in zip(inside[i].tolist(), name[i], strict=True) if n or codes[j] < 4]
                    small = [bool(codes[j] > 3 and not capital[j]) for j in slots]
                    yield int(found[i].view(np.int64)), int(at[i]), arrangements[which[i]], [_value(words[j]) for j in slots], small

        return read

    return start


_WINDOWS = {"hash": pa.int64(), "at": pa.int32(), "names": pa.int32(), "slots": pa.list_(pa.string()), "weak": pa.list_(pa.bool_())}


def _window_rows(df: DataFrame, start: Callable[[], Callable[[bytes], Iterator[Window]]]) -> DataFrame:
    """A row for every window that `start`'s function reads from `text`.

    Columns: hash, position, arrangement of names, the values behind the
    placeholders, and which of these may be no names at all.
    """
    kept = [c for c in df.columns if c != "text"]
    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in kept)
    schema += ", hash long, at int, names int, slots array<string>, weak array<boolean>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = start()
        for batch in batches:
            rows, windows = [], []
            for row, value in enumerate(batch.column(len(kept))):
                own = list(read(value.as_py() or b""))
                windows += own
                rows += [row] * len(own)
            columns = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(kept))]
            made = [pa.array([w[i] for w in windows], kind) for i, kind in enumerate(_WINDOWS.values())]
            yield pa.RecordBatch.from_arrays([*columns, *made], [*kept, *_WINDOWS])

    return df.select(*kept, F.col("text").cast("binary")).mapInArrow(run, schema)


def _screen(windows: DataFrame) -> np.ndarray:
    """Bitmap with two bits for each hash; Spark builds it in pieces of 32,768 bits, so at most SCREEN_BITS come back."""
    both = F.array("hash", F.shiftrightunsigned("hash", SCREEN_SHIFT))
    bit = F.col("part").bitwiseAND(F.lit(SCREEN_BITS - 1)) + 1
    pieces = windows.select(F.explode(both).alias("part")).groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    screen = np.zeros(SCREEN_BITS // 8, np.uint8)
    for row in pieces.collect():
        begin = (row["piece"] - 1) * 4096
        screen[begin : begin + 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return screen


def _consistent(pairs: Column) -> Column:
    """True where every value of the question stands for one value of the document."""
    asked = F.array_distinct(F.transform(pairs, lambda p: p["asked"]))
    return F.size(asked) == F.size(F.array_distinct(F.transform(pairs, lambda p: F.struct(p["asked"], p["held"]))))


def find_questions(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The questions each document holds: `doc_id`, `text_key`, `item_id`, the share `found` and the `first_word`.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`. Windows
    of nothing but placeholders are not used. Questions of fewer than five words,
    empty ones and null ones are never found, nor are they in null and empty
    documents. Repeated rows of either table count once.

    A value is weak where the question's word may be no name, or the document
    writes it small. If a stretch is consistent only without its weak values,
    its windows count where these are unchanged.
    """
    items = benchmark.where("text is not null").select("item_id", text_key().alias("item_key"), "text").distinct()
    asked = store(_window_rows(items, _asked_windows), "benchmark-windows")
    totals = asked.groupBy("item_id", "item_key").agg(F.count_distinct("at").alias("windows"))
    totals = totals.select("item_key", "windows").distinct()
    # A window of five words has at most 32 arrangements of names.
    arrangements = sorted(row["names"] for row in asked.select("names").distinct().collect())
    held = _window_rows(docs.select("doc_id", text_key().alias("text_key"), "text"), _held_windows(_screen(asked), arrangements))
    asked = asked.select(
        "item_id", "item_key", "hash", "names", F.col("at").alias("item_at"), F.col("slots").alias("asked"), F.col("weak").alias("unsure")
    )
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    zipped = F.arrays_zip("asked", F.col("slots").alias("held"), "unsure", F.col("weak").alias("small"))
    pairs = F.transform(zipped, lambda p: F.struct(p["asked"], p["held"], (p["unsure"] | p["small"]).alias("weak")))
    changed = F.exists("pairs", lambda p: p["weak"] & (p["asked"] != p["held"]))
    aligned = (
        held.join(asked, ["hash", "names"])
        .withColumn("pairs", pairs)
        .groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("places"),
            F.collect_set(F.when(~changed, F.col("item_at"))).alias("unchanged"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        )
        .withColumn(
            "places",
            F.when(_consistent(F.col("pairs")), F.col("places")).when(
                _consistent(F.filter("pairs", lambda p: ~p["weak"])), F.col("unchanged")
            ),
        )
        .where(F.size("places") > 0)
    )
    return (
        aligned.groupBy(*pair)
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.min("shift").alias("first_word"))
        .join(totals, "item_key")
        .withColumn("found", F.col("places") / F.col("windows"))
        .where(F.col("found") >= coverage)
        .select("doc_id", "text_key", "item_id", "found", "first_word")
    )


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark question, all columns unchanged."""
    found = find_questions(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    found = store(found, "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, once for each question."""
    found = find_questions(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "found", "first_word")
