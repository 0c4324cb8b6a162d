"""Exact removal of passages that an earlier document already has.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller doc_id. The search sorts suffixes, but not one for
each byte of the corpus: in every string of ``LENGTH`` bytes the 16 bytes with
the smallest hash are its anchor, so equal strings have equal anchors, at the
same distance. It runs in three passes over the documents, dealt into shards:

1. Shards send the hashes of their anchors and learn which ones other
   documents have too. All else is unique text and drops out.
2. For each shared anchor a shard sends the suffix from there on, with the
   bytes before it. Splitters sampled from the corpus deal the suffixes by
   their first bytes into ranges. Equal anchors always meet in one range, so
   no comparison crosses a border. Each range is sorted, and each string
   around an anchor learns whether a smaller doc_id has it.
3. Shards mark the bytes that those strings cover.

A shard sends each distinct passage once, whatever its number of copies, and
answers are a bit or a word for each. So a passage that a third of all
documents share makes one row for each shard, not one for each copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.batches import column, text_slices, texts

LENGTH = 50
ANCHOR = 16
#: Text bytes of a shard, and positions that are hashed at a time.
SHARD = 8 << 20
STEP = 1 << 19
#: Documents from which splitters are drawn.
SAMPLE = 500
#: Never occurs in UTF-8; stands between documents.
BORDER = 0xFF
LAST_ID = (1 << 63) - 1


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    n = len(data) - ANCHOR + 1
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    found = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(32)
    found += words[8:8 + n]
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found


def find_anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of all strings of ``length`` bytes without a border, and their hashes."""
    positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    span = length - ANCHOR + 1  # anchors to choose from in one string
    low = np.uint64((1 << 20) - 1)
    for start in range(0, len(data) - length + 1, STEP):
        part = data[start:start + STEP + length - 1]
        found = _hashes(part)
        # Equal hashes in one string: the leftmost counts.
        least = found & ~low | np.arange(len(found), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        borders = np.concatenate([[0], np.cumsum(part == BORDER, dtype=np.int32)])
        inside = borders[length:] == borders[:len(borders) - length]
        chosen = (least[inside] & low).astype(np.int64)
        chosen = chosen[_changes(chosen)]
        positions.append(chosen + start)
        hashes.append(found[chosen])
    at, first = np.unique(np.concatenate(positions), return_index=True)
    return at, np.concatenate(hashes)[first]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def multikey_order(table: np.ndarray, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ascending order of the rows of bytes, and the number of each row's run of equal rows.

    Sorts by eight bytes at a time; only rows that are still tied go on to the
    next eight. Equal rows keep the order in which ``order`` lists them.
    """
    order = np.arange(len(table)) if order is None else order

    def keys(rows: np.ndarray, k: int) -> np.ndarray:
        found = np.zeros((len(rows), 8), np.uint8)
        part = table[rows, 8 * k:8 * k + 8]
        found[:, :part.shape[1]] = part
        return found.view(">u8").ravel().astype(np.uint64)

    first = keys(order, 0)
    by_first = np.argsort(first, kind="stable")
    order, fresh = order[by_first], _changes(first[by_first])
    for k in range(1, -(-table.shape[1] // 8)):
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        rows = order[tied]
        key = keys(rows, k)
        by_key = np.lexsort((key, np.cumsum(fresh)[tied]))
        order[tied] = rows[by_key]
        fresh[tied] |= _changes(key[by_key])
    return order, np.cumsum(fresh) - 1


class Shard:
    """A shard's documents as one run of bytes, in ascending doc_id order (null last)."""

    def __init__(self, table: pa.Table, length: int):
        ids = table.column("row").combine_chunks().field("doc_id").cast(pa.int64()).fill_null(LAST_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.rows, self.ids, self.length = table.take(pa.array(order)), ids[order], length
        texts = pc.fill_null(self.rows.column("text"), "").cast(pa.binary())
        self.rows = self.rows.select(["row"])
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes
        self.ends = self.starts + sizes
        border = bytes([BORDER])
        self.data = np.frombuffer(border + border.join(texts.to_pylist()) + border, np.uint8)
        self.at, self.hashes = find_anchors(self.data, length)
        self.distinct, self.which = np.unique(self.hashes, return_inverse=True)

    def shared_here(self) -> np.ndarray:
        """For each distinct anchor, whether two documents of this shard have it."""
        owner = self.ids[np.searchsorted(self.ends, self.at)]
        order = np.argsort(self.which, kind="stable")  # positions ascend by doc_id
        last = np.cumsum(np.bincount(self.which, minlength=len(self.distinct))) - 1
        first = np.concatenate([[0], last[:-1] + 1]).astype(np.int64)
        return owner[order[first]] < owner[order[last]] if len(order) else np.empty(0, bool)

    def find_passages(self, shared: np.ndarray) -> None:
        """Keep the shared anchors; list the distinct passages around them, sorted, with their first owners."""
        self.at = self.at[shared[self.which]]
        doc = np.searchsorted(self.ends, self.at)
        back = self.length - ANCHOR
        self.owner = self.ids[doc]
        padded = np.pad(self.data, (back, self.length), constant_values=BORDER)
        around = np.lib.stride_tricks.sliding_window_view(padded, back + self.length)[self.at]
        reach = np.arange(-back, self.length)
        edge = np.flatnonzero((self.at - back < self.starts[doc]) | (self.at + self.length > self.ends[doc]))
        place, near = self.at[edge, None] + reach, doc[edge]
        around[edge] = np.where((place < self.starts[near, None]) | (place >= self.ends[near, None]), BORDER,
                                around[edge])
        around = np.roll(around, self.length, axis=1)  # the suffix comes first
        order, run = multikey_order(around)
        first = order[np.flatnonzero(_changes(run))]  # equal rows keep their order, by doc_id
        self.passages, self.owners = around[first], self.owner[first]
        self.passage = np.empty(len(order), np.int64)
        self.passage[order] = run

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """The bytes to remove, given the strings around each passage's anchor that smaller doc_ids have."""
        around = self.passages
        every = np.zeros(len(around), np.uint64)
        for j in range(self.length - ANCHOR + 1):
            every |= complete(around, j, self.length).astype(np.uint64) << np.uint64(j)
        # A later owner of a whole passage repeats all of it.
        strings = np.where(self.owner > self.owners[self.passage], every[self.passage], earlier[self.passage])
        gone = np.zeros(len(self.data), bool)
        for j in range(self.length - ANCHOR + 1):
            gone[self.at[(strings >> np.uint64(j) & np.uint64(1)).astype(bool)] - j] = True
        reach = 1  # each start of a string covers the bytes after it: twice as many at a time
        while reach < self.length:
            step = min(reach, self.length - reach)
            gone[step:] |= gone[:-step]
            reach += step
        return gone


def complete(passages: np.ndarray, j: int, length: int) -> np.ndarray:
    """Whether the string that starts ``j`` bytes before the anchor lies within the document."""
    begin = passages[:, -j] if j else passages[:, 0]
    return (begin != BORDER) & (passages[:, length - j - 1] != BORDER)


def earlier_strings(passages: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each passage: a bit for each string around its anchor that a smaller doc_id has too.

    Bit j stands for the string that starts j bytes before the anchor.
    """
    found = np.zeros(len(passages), np.uint64)
    table = np.concatenate([passages[:, length:], passages[:, :length]], axis=1)
    powers = np.cumprod(np.full(table.shape[1], 0x5851F42D4C957F2D, np.uint64))
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    back = length - ANCHOR
    hashes = np.zeros(len(passages), np.uint64)
    for i in range(back, back + length):
        hashes += codes[table[:, i]] * powers[i]
    for j in range(back + 1):
        start = back - j
        if j:
            hashes += codes[table[:, start]] * powers[start] - codes[table[:, start + length]] * powers[start + length]
        inside = np.flatnonzero(complete(passages, j, length))
        inside = inside[np.lexsort((owners[inside], hashes[inside]))]
        fresh = _changes(hashes[inside])
        first = inside[np.maximum.accumulate(np.where(fresh, np.arange(len(inside)), 0))]
        later = owners[first] < owners[inside]
        inside, first = inside[later], first[later]
        same = (table[inside, start:start + length] == table[first, start:start + length]).all(axis=1)
        found[inside[same]] |= np.uint64(1 << j)
    return found


def resolve_range(passages: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """``earlier_strings`` for all passages of a range, several shards' copies included."""
    order, run = multikey_order(passages, np.argsort(owners, kind="stable"))
    first = order[np.flatnonzero(_changes(run))]
    # Only anchors with different passages around them need a look at single strings.
    heads = np.ascontiguousarray(passages[first, :ANCHOR]).view(">u8").astype(np.uint64)
    joined = (heads[1:] == heads[:-1]).all(axis=1)
    several = np.append(joined, False) | np.insert(joined, 0, False)
    kept = first[several]
    found = np.zeros(len(first), np.uint64)
    found[several] = earlier_strings(passages[kept], owners[kept], length)
    every = np.zeros(len(first), np.uint64)
    for j in range(length - ANCHOR + 1):
        every |= complete(passages[first], j, length).astype(np.uint64) << np.uint64(j)
    out = np.empty(len(passages), np.uint64)
    out[order] = np.where(owners[order] > owners[first][run], every[run], found[run])
    return out


def _runs(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """(key, start, stop) of each run of equal keys."""
    cuts = np.flatnonzero(_changes(keys)).tolist()
    return [(int(keys[a]), a, b) for a, b in zip(cuts, [*cuts[1:], len(keys)])]


def _bytes_of(values: pa.ChunkedArray) -> np.ndarray:
    """All values of a binary column behind each other, however many bytes they have together."""
    parts = [np.empty(0, np.uint8)]
    for chunk in values.chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
        if ends[-1] > ends[0]:
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0]:ends[-1]])
    return np.concatenate(parts)


def _whole_characters(data: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """``cut`` with every byte of the UTF-8 characters that it cuts in part."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(cut, starts), np.diff(np.append(starts, len(data))))


def _parts(table: pa.Table, step: int) -> list[bytes]:
    """The answers to one step's questions, in the order in which they were asked."""
    rows = table.filter(pc.equal(table.column("step"), step)).sort_by("part")
    return rows.column("data").to_pylist()


ASKED = "part int, shard int, data binary, owners binary"
ANSWERED = "shard int, step int, part int, data binary"


def find_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD,
                 characters: bool = False) -> DataFrame:
    """Each row of ``docs`` without the bytes that a document with a smaller doc_id also has.

    A byte goes if it lies in a string of ``length`` bytes (50 to 79) that also
    starts in a document with a smaller doc_id. All strings are judged on the
    input. Returns row (a struct of the columns other than text), kept (the
    bytes left, joined), n_bytes, n_removed and n_spans (runs of removed bytes).
    With ``characters``, a character that is removed in part goes as a whole.

    A null text counts as empty, a null doc_id as larger than all others, and
    rows that share a doc_id never remove each other's text.
    """
    spark = docs.sparkSession
    size, n = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    parts = max(1, shards // 2)
    others = F.struct(*[column(c) for c in docs.columns if c != "text"])
    dealt = docs.select("text", others.alias("row"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    splitters = _splitters(docs, parts, n, length)

    def ask_anchors(table: pa.Table) -> pa.Table:
        shard = Shard(table, length)
        slot = ((shard.distinct >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        heads = shard.distinct.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6]  # 48 bits are enough here
        rows = [(part, heads[a:b].tobytes()) for part, a, b in _runs(slot)]
        return _table(ASKED, [p for p, _ in rows], [table.column("shard")[0].as_py()] * len(rows),
                      [d for _, d in rows], [None] * len(rows))

    def answer_anchors(table: pa.Table) -> pa.Table:
        both = np.pad(_bytes_of(table.column("data")).reshape(-1, 6), ((0, 0), (2, 0)))
        both = both.view(">u8").ravel().astype(np.uint64)
        values, counts = np.unique(both, return_counts=True)
        values = values[counts > 1]
        at = np.minimum(np.searchsorted(values, both), max(0, len(values) - 1))
        shared = values[at] == both if len(values) else np.zeros(len(both), bool)
        sizes = [n // 6 for n in pc.binary_length(table.column("data")).to_pylist()]
        bits = [np.packbits(shared[e - n:e]).tobytes() for e, n in zip(np.cumsum(sizes).tolist(), sizes)]
        return _table(ANSWERED, table.column("shard").to_pylist(), [1] * len(bits), table.column("part").to_pylist(),
                      bits)

    def with_passages(table: pa.Table, answers: pa.Table) -> Shard:
        shard = Shard(table, length)
        slot = ((shard.distinct >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
        bits = [np.unpackbits(np.frombuffer(d, np.uint8), count=b - a)
                for d, (_, a, b) in zip(_parts(answers, 1), _runs(slot))]
        shared = np.concatenate([np.empty(0, np.uint8), *bits]).astype(bool)
        shard.find_passages(shared | shard.shared_here())
        return shard

    def ranges(shard: Shard) -> list[tuple[int, int, int]]:
        heads = np.ascontiguousarray(shard.passages[:, :8]).view(">u8").ravel().astype(np.uint64)
        return _runs(np.searchsorted(splitters, heads, "right"))

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table(ASKED, [], [], [], [])
        shard = with_passages(table, answers)
        runs = ranges(shard)
        return _table(ASKED, [r for r, _, _ in runs], [table.column("shard")[0].as_py()] * len(runs),
                      [shard.passages[a:b].tobytes() for _, a, b in runs],
                      [shard.owners[a:b].astype("<i8").tobytes() for _, a, b in runs])

    def answer_passages(table: pa.Table) -> pa.Table:
        owners = [np.frombuffer(o, "<i8") for o in table.column("owners").to_pylist()]
        passages = _bytes_of(table.column("data")).reshape(-1, 2 * length - ANCHOR)
        found = resolve_range(passages, np.concatenate(owners), length)
        ends = np.cumsum([len(o) for o in owners]).tolist()
        return _table(ANSWERED, table.column("shard").to_pylist(), [2] * len(owners),
                      table.column("part").to_pylist(),
                      [found[e - len(o):e].astype("<u8").tobytes() for e, o in zip(ends, owners)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table_of_kept(table, [])
        shard = with_passages(table, answers)
        earlier = np.frombuffer(b"".join(_parts(answers, 2)), "<u8")
        gone = shard.covered(earlier)
        rows = []
        for a, b in zip(shard.starts.tolist(), shard.ends.tolist()):
            cut = gone[a:b]
            if characters and cut.any():
                cut = _whole_characters(shard.data[a:b], cut)
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(b > a and cut[0])
            kept = shard.data[a:b][~cut].tobytes() if spans else shard.data[a:b].tobytes()
            rows.append((kept, b - a, b - a - len(kept), spans))
        return _table_of_kept(shard.rows, rows)

    by_shard = dealt.groupBy("shard")
    shared = by_shard.applyInArrow(ask_anchors, ASKED).groupBy("part").applyInArrow(answer_anchors, ANSWERED)
    asked = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(ask_passages, ASKED)
    answers = shared.union(asked.groupBy("part").applyInArrow(answer_passages, ANSWERED))
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(
        remove, T.StructType([dealt.schema["row"], T.StructField("kept", T.BinaryType()), *counts]))


def _table(schema: str, *columns: list) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _table_of_kept(rows: pa.Table, found: list[tuple[bytes, int, int, int]]) -> pa.Table:
    kept, *counts = zip(*found) if found else ([], [], [], [])
    names = ["n_bytes", "n_removed", "n_spans"]
    return pa.table({"row": rows.column("row"), "kept": pa.array(kept, pa.binary()),
                     **{name: pa.array(c, pa.int64()) for name, c in zip(names, counts)}})


def _splitters(docs: DataFrame, parts: int, n: int, length: int) -> np.ndarray:
    """First bytes that cut the corpus's anchors into ``parts`` even ranges, from about ``SAMPLE`` documents."""

    def heads(batches):
        for batch in text_slices(batches, "text"):
            for text in texts(batch, "text"):
                data = np.frombuffer(text.encode() + bytes([BORDER]), np.uint8)
                at, _ = find_anchors(data, length)
                at = at[np.linspace(0, len(at) - 1, min(100, len(at))).astype(np.int64)]
                found = np.ascontiguousarray(data[at[:, None] + np.arange(8)]).view(">i8").ravel()
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["head"])

    if parts == 1:
        return np.empty(0, np.uint64)
    sample = docs.select("text").sample(min(1.0, SAMPLE / n), seed=1).mapInArrow(heads, "head long")
    found = np.sort(np.array([r.head for r in sample.collect()], np.int64).view(np.uint64))
    return np.unique(found[np.arange(1, parts) * len(found) // parts]) if len(found) else found


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of text; documents left without text go.

    Characters that a removed passage cuts in two go as well. n_chars, where
    present, is counted anew. All other columns and the column order stay.
    """
    found = find_repeats(docs, length, characters=True).select(
        "row", F.col("kept").cast("string").alias("text")).where("text <> ''")
    out = [F.col("text") if c == "text" else F.char_length("text").cast(docs.schema[c].dataType).alias(c)
           if c == "n_chars" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.select(*out)


def repeat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal leaves of each document of the corpus, as counts and a checksum."""
    found = find_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
