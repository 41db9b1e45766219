"""Token-id files with a minimal perfect hash index.

Documents are encoded and written in ascending key order as raw id files ("shards"), each a
small header followed by the ids of its documents back to back.  An index over all documents
maps a key to its shard, offset and length in constant time: keys are hashed into index
buckets, and within a bucket a pilot number per small group of keys sends every key to a slot
of its own, with no slot left over.  A slot keeps a fingerprint of its key, so that unknown
keys are recognised.

Shard file, little-endian: four int64 (magic, bytes per id, documents, documents without a
key), then per document its key (int64) and its number of ids (int64), then all ids, then one
line feed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = 0x544F4B53
SHARD_BYTES = 8 << 20
KEYS_PER_BUCKET = 4096
TEXTS_AT_ONCE = 4_000
MARKS = ".,;:!?"
#: Words whose ids a worker keeps from one shard to the next, if they are more than the last texts held.
REMEMBERED = 300_000
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def _joined(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``flat`` one after another, each followed by its tail unless that is negative.

    Also returns where each run begins in the result and how long it is there.
    """
    lengths = sizes + (tails >= 0)
    ends = np.cumsum(lengths, dtype=np.int32)
    before = np.cumsum(sizes, dtype=np.int32) - sizes
    found, place = np.empty(ends[-1] if len(ends) else 0, flat.dtype), np.arange(sizes.sum(), dtype=np.int32)
    found[place + np.repeat(ends - lengths - before, sizes)] = flat[place + np.repeat(starts - before, sizes)]
    found[ends[tails >= 0] - 1] = tails[tails >= 0]
    return found, ends - lengths, lengths


class WordEncoder:
    """Encode texts through their distinct words.

    Only for tokenizers that drop white space and never join words, where the ids of a text
    are those of its words in order; any other raises an error.  A mark at the end of a word is
    set apart, so that a word is encoded once, with or without it.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.bare = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # words of plain lower-case letters need no normalising and no splitting but at blanks
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bare.normalizer, self.bare.pre_tokenizer = None, pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), letters])
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.ends[i] = token.endswith("</w>")
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if encode(" a  bc\n1 2 . ,\t'S ") != sum(map(encode, ("a", "bc", "1", "2", ".", ",", "'S")), []):
            raise ValueError("the ids of this tokenizer depend on the white space between words")
        self.folds = all(encode(c) == encode(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        self.marks = {m: encode(m)[0] for m in MARKS if len(encode(m)) == 1 and encode(f"a{m}") == encode("a") + encode(m)}
        probe = " ".join(["unbelievable", "qxzvkjw", *map(chr, [*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])])
        if self.bare.encode(probe, add_special_tokens=False).ids != encode(probe):
            self.bare = self.tokenizer
        self.known = pa.array([], pa.string()), np.zeros(0, self.dtype), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words back to back, where each word's begin, and how many it has.

        The words of the last texts are remembered.
        """
        known, old, old_starts, old_sizes = self.known
        at = pc.index_in(words, known).fill_null(-1).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(at < 0)
        flat, starts, sizes = self._learn(words.take(new))
        all_starts, all_sizes = np.empty(len(words), np.int32), np.empty(len(words), np.int32)
        all_starts[new], all_sizes[new] = starts, sizes
        met = at >= 0
        all_starts[met], all_sizes[met] = old_starts[at[met]] + len(flat), old_sizes[at[met]]
        flat = np.concatenate([flat, old])
        # what was not met again for a while goes, so that the memory stays about as large as two shards' words
        idle = np.ones(len(known), bool)
        idle[at[met]] = False
        kept = np.flatnonzero(idle)[: max(0, REMEMBERED - len(words))]
        again = np.r_[all_starts, old_starts[kept] + len(flat) - len(old)], np.r_[all_sizes, old_sizes[kept]]
        self.known = pa.concat_arrays([words, known.take(kept)]), *_joined(flat, *again, np.full(len(words) + len(kept), -1))
        return flat, all_starts, all_sizes

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat, starts, sizes = [], np.zeros(len(words), np.int32), np.zeros(len(words), np.int32)
        plain = pc.match_substring_regex(words, "^[a-zß-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        done, at = pc.equal(words, "").to_numpy(zero_copy_only=False), 0
        # words of letters alone are encoded together and cut where words end
        for tokenizer, chosen in ((self.bare, plain & letters), (self.tokenizer, ~plain & letters)):
            places = np.flatnonzero(chosen)
            for k in range(0, len(places), 10_000):
                part = places[k : k + 10_000]
                ids = np.array(tokenizer.encode(" ".join(words.take(part).to_pylist()), add_special_tokens=False).ids, self.dtype)
                stops = np.flatnonzero(self.ends[ids]) + 1
                if len(stops) == len(part):
                    sizes[part], starts[part], done[part] = np.diff(stops, prepend=0), at + np.r_[0, stops[:-1]], True
                    flat.append(ids)
                    at += len(ids)
        rest = np.flatnonzero(~done)
        for place, found in zip(rest.tolist(), self.tokenizer.encode_batch_fast(words.take(rest).to_pylist(), add_special_tokens=False)):
            starts[place], sizes[place] = at, len(found.ids)
            flat.append(np.array(found.ids, self.dtype))
            at += len(found.ids)
        return np.concatenate([np.zeros(0, self.dtype), *flat]), starts, sizes

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[bytes, np.ndarray]]:
        """The ids of some texts at a time, ``end_id`` after each, and how many each text has."""
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(k, TEXTS_AT_ONCE)
            split = pc.ascii_split_whitespace(pc.ascii_lower(part) if self.folds else part)
            places = split.flatten().dictionary_encode()
            words = places.dictionary
            tails = np.full(len(words), -1, np.int64)
            for mark, i in self.marks.items():
                tails[pc.ends_with(words, mark).to_numpy(zero_copy_only=False)] = i
            stems = pc.utf8_slice_codeunits(words, 0, -1)
            tails[~pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)] = -1
            stems = pc.if_else(pa.array(tails >= 0), stems, words).dictionary_encode()
            own = stems.indices.to_numpy()
            flat, starts, sizes = self._ids_of(stems.dictionary)
            flat, starts, sizes = _joined(flat, starts[own], sizes[own], tails)
            # even a text without words is split into one empty word, which the end id follows
            code, last = places.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
            tails = np.full(len(code), -1, np.int64)
            tails[last - 1] = end_id
            ids, _, lengths = _joined(flat, starts[code], sizes[code], tails)
            yield ids.tobytes(), np.diff(np.cumsum(lengths, dtype=np.int64)[last - 1], prepend=0)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so that its cache outlives a task."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the shard files to a new folder ``path``.

    Documents are in ascending key order across shards; those without a key come first, and
    repeated keys lie next to each other, in an order fixed by their text.  Null and empty
    texts hold the end id alone.  An empty table gives no documents.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = (
        docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange(max(1, -(-size // SHARD_BYTES)), *order)
        .sortWithinPartitions(*order)
    )
    rows.mapInArrow(_shard_writer(definition, end_id), "shard binary").select(F.col("shard").cast("string").alias("value")).write.text(path)


def _shard_writer(definition: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        keys, lengths, payload, missing = [], [], [], 0
        for batch in batches:
            missing += batch.column(0).null_count
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            for ids, sizes in encoder.encode(batch.column(1), end_id):
                payload.append(ids)
                lengths.append(sizes)
        if lengths:
            head = np.array([MAGIC, encoder.dtype.itemsize, sum(map(len, lengths)), missing], "<i8").tobytes()
            table = np.concatenate(keys).astype("<i8").tobytes() + np.concatenate(lengths).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([b"".join([head, table, *payload])], pa.binary())], ["shard"])

    return write


def _parse(content: memoryview) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Keys, numbers of ids, documents without a key, and all ids of a shard."""
    magic, width, n, missing = np.frombuffer(content, "<i8", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    keys = np.frombuffer(content, "<i8", n, 32)
    lengths = np.frombuffer(content, "<i8", n, 32 + 8 * n)
    return keys, lengths, missing, np.frombuffer(content, f"<u{width}", int(lengths.sum()), 32 + 16 * n)


def _files(spark: SparkSession, path: str) -> DataFrame:
    name = F.regexp_extract(F.col("path"), r"part-(\d+)", 1).cast("int")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 1").select(name.alias("shard"), "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: shard, key, run (copies of the key before it in the shard),
    offset and length in ids, and ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, lengths, missing, ids = _parse(memoryview(content.as_buffer()))
                n = len(keys)
                known = np.arange(n) >= missing
                new = np.r_[True, (keys[1:] != keys[:-1]) | (known[1:] != known[:-1])]
                run = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
                ends = np.cumsum(lengths)
                for k in range(0, n, 2000):
                    part = slice(k, min(n, k + 2000))
                    first = int(ends[k] - lengths[k])
                    raw = ids[first : int(ends[part][-1])].astype("<u4")
                    bounds = np.r_[0, ends[part] - first].astype("<i8") * 4
                    texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(bounds) - 1, shard, "i4")),
                            pa.array(keys[part], mask=~known[part]),
                            pa.array(run[part]),
                            pa.array(ends[part] - lengths[part]),
                            pa.array(lengths[part]),
                            texts.cast(pa.binary()),
                        ],
                        ["shard", "key", "run", "offset", "length", "ids"],
                    )

    return _files(spark, path).mapInArrow(read, "shard int, key long, run long, offset long, length long, ids binary")


def _hashes(key: str = "key", copy: str = "copy") -> list[Column]:
    known = F.coalesce(F.col(key), F.lit(0)), F.col(key).isNull(), F.col(copy)
    return [F.xxhash64(*known).alias("place"), F.xxhash64(F.lit("check"), *known).alias("check")]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slots(place: np.ndarray, check: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (_mixed(place ^ _mixed(check + pilots)) % np.uint64(size)).astype(np.int64)


def _group(check: np.ndarray, size: int) -> np.ndarray:
    return ((check >> np.uint64(33)) % np.uint64(size // 3 + 1)).astype(np.int64)


def perfect_hash(place: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Pilots that send n distinct keys, each given by two hashes, to the slots 0 to n - 1."""
    n = len(place)
    group = _group(check, n)
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(n // 3 + 2))
    pilots, free = np.zeros(n // 3 + 1, np.uint64), np.ones(n, bool)
    for g in np.argsort(-np.diff(starts), kind="stable"):
        own = order[starts[g] : starts[g + 1]]
        first, step = 0, 64
        while len(own):
            tried = np.arange(first, first + step, dtype=np.uint64)
            slots = _slots(place[own][None], check[own][None], tried[:, None], n)
            ordered = np.sort(slots, axis=1)
            good = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                k = int(good.argmax())
                pilots[g], free[slots[k]] = tried[k], False
                break
            first, step = first + step, min(step * 2, 1 << 14)
            if first > 1 << 26:
                raise ValueError("two keys share both hashes")
    return pilots


def build_index(entries: DataFrame, buckets: int) -> DataFrame:
    """Index rows (bucket, pilots, slots) of entries (key, copy, shard, offset, length)."""

    def build(table: pa.Table) -> pa.Table:
        place, check = (table[c].to_numpy().view(np.uint64) for c in ("place", "check"))
        pilots = perfect_hash(place, check)
        at = _slots(place, check, pilots[_group(check, len(place))], len(place))
        slots = np.zeros(len(place), SLOT)
        slots["fingerprint"][at] = (check & np.uint64(0xFFFFFFFF)).astype("u4")
        for name in ("shard", "offset", "length"):
            slots[name][at] = table[name].to_numpy()
        return pa.table({"bucket": table["bucket"][:1], "pilots": pa.array([pilots.tobytes()], pa.binary()), "slots": pa.array([slots.tobytes()], pa.binary())})

    hashed = entries.select(*_hashes(), "shard", "offset", "length")
    return hashed.withColumn("bucket", F.pmod("place", F.lit(buckets))).groupBy("bucket").applyInArrow(build, "bucket long, pilots binary, slots binary")


def look_up(index: DataFrame, keys: DataFrame, buckets: int) -> DataFrame:
    """Where the documents of (key, copy) lie: adds shard, offset and length; unknown keys are left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, pilots, slots in zip(batch.column(0), batch.column(1), batch.column(2)):
                rows = wanted.values
                place, check = (rows.field(k).to_numpy().view(np.uint64) for k in (2, 3))
                pilot, slot = np.frombuffer(pilots.as_buffer(), np.uint64), np.frombuffer(slots.as_buffer(), SLOT)
                found = slot[_slots(place, check, pilot[_group(check, len(slot))], len(slot))]
                hit = pa.array(found["fingerprint"] == (check & np.uint64(0xFFFFFFFF)))
                where = [pa.array(np.ascontiguousarray(found[n])) for n in ("shard", "offset", "length")]
                yield pa.RecordBatch.from_arrays([rows.field(0), rows.field(1), *where], ["key", "copy", "shard", "offset", "length"]).filter(hit)

    wanted = (
        keys.select("key", "copy", *_hashes())
        .withColumn("bucket", F.pmod("place", F.lit(buckets)))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("key", "copy", "place", "check")).alias("wanted"))
    )
    return wanted.join(index, "bucket").select("wanted", "pilots", "slots").mapInArrow(find, "key long, copy long, shard int, offset long, length long")


def numbered_copies(entries: DataFrame) -> DataFrame:
    """Replace ``run`` by ``copy``: how many documents of the same key lie before, in any shard.

    Only the first key of a shard can go on from earlier shards, so one row per shard decides.
    """
    ends = entries.groupBy("shard").agg(
        F.min_by(F.struct("key"), "offset").alias("first"), F.max_by(F.struct("key", "run"), "offset").alias("last")
    )
    a, b = ends.alias("a"), ends.alias("b")
    carried = (
        a.join(b, F.col("a.first.key").eqNullSafe(F.col("b.last.key")) & (F.col("b.shard") < F.col("a.shard")))
        .groupBy(F.col("a.shard").alias("_shard"), F.col("a.first.key").alias("_key"))
        .agg(F.sum(F.col("b.last.run") + 1).alias("_before"))
    )
    joined = entries.join(carried, (F.col("shard") == F.col("_shard")) & F.col("key").eqNullSafe(F.col("_key")), "left")
    return joined.withColumn("copy", F.col("run") + F.coalesce("_before", F.lit(0))).drop("_shard", "_key", "_before", "run")


def token_report(docs: DataFrame, path: str, definition: str, end_id: int) -> DataFrame:
    """Write and index the token files of all documents, then find and read each one again.

    Returns per document: doc_id, start (ids of all documents before it), n_tokens and the
    checksum of its ids.  The index is left beside the files, in ``<path>-index``.
    """
    spark = docs.sparkSession
    write_token_files(docs, path, definition, end_id)
    payload = read_token_files(spark, path).select("shard", "key", "run", "offset", "length", F.crc32("ids").alias("ids_crc32"))
    payload.write.parquet(f"{path}-entries")
    entries = spark.read.parquet(f"{path}-entries")
    buckets = entries.count() // KEYS_PER_BUCKET + 1
    build_index(numbered_copies(entries), buckets).write.parquet(f"{path}-index")

    copies = docs.groupBy(F.col("doc_id").cast("long").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    keys = copies.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    found = look_up(spark.read.parquet(f"{path}-index"), keys, buckets)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = entries.groupBy("shard").agg(F.sum("length").alias("_ids")).select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    return (
        found.join(entries.select("shard", "offset", "ids_crc32"), ["shard", "offset"])
        .join(starts, "shard")
        .select(F.col("key").alias("doc_id"), (F.col("_before") + F.col("offset")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")
    )
