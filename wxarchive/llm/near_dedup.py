"""Near-duplicate documents by MinHash, with odd sketches to verify candidates.

A document is its set of distinct five-word shingles. Its MinHash samples serve twice: in bands
they name the buckets where similar documents meet, and folded into a parity bitmap (an odd
sketch) they tell how many samples two documents do not share, from the population count of the
two bitmaps' XOR. Only pairs that pass the sketch are compared on their full sets.

Groups of thousands of near copies meet in the same buckets, and nearly all of their pairs would
only repeat what is known. So the work goes in two steps. First every document of a bucket is
compared with the bucket's hub, the document that most others meet; this already connects almost
every group. Then only documents of one bucket that are still unconnected are compared with each
other, in blocks of bounded size whose tasks report links, not pairs. No pair that shares a bucket
is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.components import connected_components
from wxarchive.llm.storage import stored
from wxarchive.llm.words import distinct, mix, shingles, word_blocks

SHINGLE_WORDS = 5
SAMPLES = 120
MISSED = 1e-6  # most chance that a pair of just the wanted similarity shares no band
SKETCH_BITS = 512
BLOCK_DOCS = 512

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def largest_difference(percent: int, sigmas: float = 5.0) -> int:
    """Most differing sketch bits that a pair of at least this similarity shows, `sigmas` above the mean."""
    unlike = SAMPLES * (100 - percent) / 100
    shrink = math.exp(-4 * unlike / SKETCH_BITS)
    mean = SKETCH_BITS / 2 * (1 - shrink)
    spread = math.sqrt((2 * shrink) ** 2 * unlike * percent / 100 + mean * (1 - mean / SKETCH_BITS))
    return math.ceil(mean + sigmas * spread)


def band_rows(percent: int) -> int:
    """Samples per band: the most that still bring pairs of this similarity together; 5 for 85 %, 4 for 80 %."""
    fitting = (r for r in range(SAMPLES, 1, -1) if SAMPLES % r == 0 and (1 - (percent / 100) ** r) ** (SAMPLES // r) <= MISSED)
    return next(fitting, 1)


def minhash(sets, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (documents x bands of `rows` samples) and odd sketches (documents x 64-bit words) of non-empty sets."""
    docs = len(sets.bounds) - 1
    bands = np.zeros((docs, SAMPLES // rows), np.uint64)
    sketch = np.zeros((docs, SKETCH_BITS // 64), np.uint64)
    each = np.arange(docs)
    for k in range(SAMPLES):
        values = sets.hashes * _SEEDS[k]
        values ^= values >> np.uint64(32)
        sample = mix(np.minimum.reduceat(values, sets.bounds[:-1]) + np.uint64(k))
        bands[:, k // rows] = mix(bands[:, k // rows] + sample)
        at = sample % np.uint64(SKETCH_BITS)
        sketch[each, (at >> np.uint64(6)).astype(np.intp)] ^= np.uint64(1) << (at & np.uint64(63))
    return bands, sketch


def _longs(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.view(np.int64).ravel()))


def _signatures(rows: int):
    def sign(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, words in word_blocks(batch.column("text")):
                sets = distinct(shingles(words, SHINGLE_WORDS))
                sizes = np.diff(sets.bounds)
                some = np.flatnonzero(sizes)
                bands, sketch = np.zeros((len(sizes), SAMPLES // rows), np.uint64), np.zeros((len(sizes), SKETCH_BITS // 64), np.uint64)
                keys = np.zeros((2, len(sizes)), np.uint64)
                if len(some):
                    sets.bounds = np.append(sets.bounds[:-1][some], sets.bounds[-1])
                    bands[some], sketch[some] = minhash(sets, rows)
                    keys[0, some] = np.add.reduceat(mix(sets.hashes), sets.bounds[:-1])
                    keys[1, some] = np.add.reduceat(mix(sets.hashes ^ np.uint64(0x5851F42D4C957F2D)), sets.bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sizes)), pa.array(sizes), *map(pa.array, keys.view(np.int64)), _longs(bands), _longs(sketch)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return sign


def _full_sets(batches):
    for batch in batches:
        for first, words in word_blocks(batch.column("text")):
            sets = distinct(shingles(words, SHINGLE_WORDS))
            offsets = pa.array(sets.bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets.bounds) - 1), pa.ListArray.from_arrays(offsets, pa.array(sets.hashes.view(np.int64)))],
                names=["doc_id", "shingles"],
            )


def _bits_apart(a: str, b: str):
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(1, SKETCH_BITS // 64)), F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0])))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def _hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member of a bucket with the bucket's hub, where sizes and sketches allow a link."""
    met = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    hubs = (
        members.join(met, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("minus_id"), "n_shingles", "sketch")).alias("hub"))
    )
    pairs = members.join(stored(hubs, "hubs"), "bucket").select(
        F.col("doc_id").alias("a"), (-F.col("hub.minus_id")).alias("b"), "n_shingles", "sketch", F.col("hub.n_shingles").alias("hub_n"), F.col("hub.sketch").alias("hub_sketch")
    )
    alike = (F.least("n_shingles", "hub_n") * 100 >= F.greatest("n_shingles", "hub_n") * percent) & (_bits_apart("sketch", "hub_sketch") <= largest_difference(percent))
    return pairs.where("a <> b").where(alike).select("a", "b").distinct()


def _links_in_block(ids, sides, components, sketches, tokens, percent: int) -> list[tuple[int, int]]:
    """Links between unconnected documents of one block; `tokens` are their full sets."""
    sizes = np.array([len(t) for t in tokens])
    words = 1 << max(4, int(sizes.max() - 1).bit_length() - 1)
    bitmap = np.zeros((len(ids), words), np.uint64)
    for i, own in enumerate(tokens):
        at = own % np.uint64(words * 64)
        np.bitwise_or.at(bitmap[i], (at >> np.uint64(6)).astype(np.intp), np.uint64(1) << (at & np.uint64(63)))
    spare = sizes - np.bitwise_count(bitmap).sum(axis=1)
    found, limit, one_block = [], largest_difference(percent), (sides == sides[0]).all()
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        wanted = (components[rest] != components[i]) & (apart <= limit) & (small * 100 >= large * percent)
        if not one_block:
            wanted &= sides[rest] != sides[i]
        for js in np.array_split(others := np.flatnonzero(wanted) + i + 1, len(others) // 256 + 1):
            most = np.bitwise_count(bitmap[js] & bitmap[i]).sum(axis=1) + np.minimum(spare[js], spare[i])
            for j in js[most * 100 >= (sizes[js] + sizes[i] - most) * percent]:
                shared = len(np.intersect1d(tokens[i], tokens[j], assume_unique=True))
                if shared * 100 >= (sizes[i] + sizes[j] - shared) * percent:
                    found.append((int(ids[i]), int(ids[j])))
    return found


def _compare_blocks(percent: int):
    """Read rows sorted by `bucket, low, high` and report links block by block; a block is bounded in size."""

    def flush(rows: pa.Table):
        tokens = [t.values.to_numpy().view(np.uint64) for t in rows.column("shingles").combine_chunks()]
        sketches = np.array(rows.column("sketch").to_pylist(), dtype=np.int64).view(np.uint64)
        links = _links_in_block(*(rows.column(c).to_numpy() for c in ("doc_id", "side", "component")), sketches, tokens, percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def compare(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                yield flush(rows.slice(first, last - first))
            held = rows.slice(edges[-1])
        if held:
            yield flush(held)

    return compare


def _unconnected_links(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one bucket that lie in different components so far.

    In a bucket of two, the only pair has been compared already: one of them is the hub.
    """
    members = members.where("members > 2")
    known = components.select(F.col("node").alias("doc_id"), "component")
    placed = stored(members.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "bucket-components")
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("bucket")
    # A member joins one comparison with every block of its bucket, its own included.
    blocks = F.ceil(F.col("members") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = (
        placed.join(stored(open_buckets, "open-buckets"), "bucket")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "component", "sketch", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    # Equal blocks have one side only; there `side` is 0 for all members.
    full = rows.join(sets, "doc_id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return full.mapInArrow(_compare_blocks(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id, n_shingles, component_id, kept`.

    Two documents are linked when their shingle sets share at least `percent` % of their union.
    `component_id` is the smallest id reachable over links, and the document that carries it is
    kept. Texts with fewer than five words are one shingle; those without words are linked with
    nothing. Repeated ids belong to the component of their smallest text group; a null id takes
    part in nothing and is kept. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = stored(texts.mapInArrow(_signatures(band_rows(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"), "signatures")
    usable = signatures.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    groups = stored(usable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.count("doc_id").alias("copies")), "equal-sets")

    firsts = groups.select(F.col("first_id").alias("doc_id"), *same_set)
    buckets = usable.join(firsts, ["doc_id", *same_set], "left_semi").select("doc_id", "n_shingles", "sketch", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").agg(F.count("doc_id").alias("members")).where("members > 1"), "shared-buckets")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    wanted = members.select("doc_id").distinct()
    sets = stored(texts.join(wanted, "doc_id").mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "full-sets")

    links = stored(_confirmed(_hub_pairs(members, percent), sets, percent), "hub-links")
    components = connected_components(links)
    more = stored(_unconnected_links(members, sets, components, percent), "more-links")
    if not more.isEmpty():
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    # Only documents that are a copy of another or linked to one take part in the join back.
    found = groups.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").where("copies > 1 or component is not null")
    found = stored(found.select(*same_set, F.coalesce("component", "first_id").alias("component_id")), "set-components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    joined = signatures.join(found, same_set, "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
