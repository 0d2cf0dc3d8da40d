"""Near-duplicate texts by Order MinHash and banded alignment.

A text is its sequence of words, and its k-mers are all runs of three words, with marks for the
start and end of the text, each labelled with how often it has occurred before. A sketch takes
the two k-mers with the smallest hashes and keeps them in the order of the text, so two texts
share a sketch only if both k-mers stand in both texts in the same order, which follows their
edit similarity (Marçais et al., "Locality sensitive hashing for the edit distance"). Texts that
share one of the sketches are candidates. They are near duplicates if at most one word in five
has to be changed, left out or added.

A changed word spoils three k-mers, so near duplicates with edits all over the text have about a
third of all their k-mers in common, and agree in a sketch with a chance of 0.12 or more. Of 56
sketches they share none in about one case in a thousand.

Before any text is read again, candidates are compared by their numbers of words and by a profile
of them, which rules out nearly all others. Each text is first aligned with one candidate only,
which links most classes. Of the candidates that are then still in different classes, all are
compared, so no pair is left out. Equal texts count once until the end.

Null texts stand alone. Texts without words are duplicates only of equal texts. Rows that repeat
a doc_id each have a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from .chunks import text_slices
from .components import components, label_rows
from .tables import read_table, stored
from .words import PRIME, mix, window_hashes, word_hashes

SKETCHES = 56
WORDS = 3  # in a k-mer
SIMILARITY = 0.8
PLACE_BITS = 24  # the low bits of a hash give way to its place; more in texts that need more
PROFILE = 256  # groups of words that are counted for each text
BLOCK = 512  # texts of one sketch that are compared with as many others in one step
DEALT = 20_000  # texts in one task of that step
ALIGNED = 2_000  # pairs of texts that one task aligns
SLOTS = 1 << 25  # for the ids of texts to fetch; 4 MB of bits


def labelled_kmers(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers with their occurrence number, and how many each text has.

    A text without words has none.
    """
    # Zeros before each text and after the last one mark where they start and end.
    pad = WORDS - 1
    marked = np.insert(words, np.repeat(np.append(np.cumsum(lengths) - lengths, len(words)), pad), np.uint64(0))
    counts = np.where(lengths > 0, lengths + pad, 0)
    kmers = window_hashes(marked, list(range(WORDS)))[np.repeat(lengths > 0, lengths + pad)]
    text = np.repeat(np.arange(len(lengths)), counts)
    by_text = mix(kmers + text.astype(np.uint64) * PRIME)
    order = np.argsort(by_text, kind="stable")
    new = np.concatenate([[True], np.diff(by_text[order]) != 0])[: len(order)]
    run = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - run
    return mix(kmers + occurrence * PRIME), counts


def sketches(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row of sketches for each text that has words."""
    kmers, counts = labelled_kmers(words, lengths)
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    if not len(starts):
        return np.zeros((0, SKETCHES), np.int64)
    place = (np.arange(len(kmers)) - np.repeat(starts, counts)).astype(np.uint64)
    low = np.uint64((1 << max(PLACE_BITS, int(counts.max()).bit_length())) - 1)
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    factors = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(SKETCHES):
        turned = kmers * factors[i]
        turned &= ~low
        turned |= place
        first = (np.minimum.reduceat(turned, starts) & low).astype(np.int64)
        turned[starts + first] = ~np.uint64(0)
        second = (np.minimum.reduceat(turned, starts) & low).astype(np.int64)
        second = np.where(counts > 1, second, first)
        a, b = kmers[starts + np.minimum(first, second)], kmers[starts + np.maximum(first, second)]
        out[:, i] = mix(mix(a + np.uint64(i)) + b)
    return out.view(np.int64)


def profiles(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many words of each group every text has, counted up to 255."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    group = (mix(words) >> np.uint64(56)).astype(np.int64)
    counts = np.bincount(text * PROFILE + group, minlength=len(lengths) * PROFILE)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, PROFILE)


def sketch_texts(documents: DataFrame) -> DataFrame:
    """Columns doc_id, digest of the text, sketches (empty for a text without words), marks (32 bits
    of each sketch), the number of words, and their profile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                words, lengths = word_hashes(part)
                ends = np.cumsum(np.concatenate([[0], (lengths > 0) * SKETCHES]))
                own_sketches = sketches(words, lengths)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own_sketches.ravel()))
                marks = np.zeros((len(part), SKETCHES), np.uint32)
                marks[lengths > 0] = own_sketches.view(np.uint64) >> np.uint64(32)
                marks = pa.array([m.tobytes() for m in marks], pa.binary())
                own = batch.slice(at, len(part))
                profile = pa.array([p.tobytes() for p in profiles(words, lengths)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("digest"), lists, marks, pa.array(lengths, pa.int32()), profile],
                    ["doc_id", "digest", "sketches", "marks", "n_words", "profile"],
                )
                at += len(part)

    return (
        documents.where("text is not null")
        .select(F.col("doc_id").cast("long"), text_digest().alias("digest"), "text")
        .mapInArrow(run, "doc_id long, digest binary, sketches array<long>, marks binary, n_words int, profile binary")
    )


def trimmed(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two sequences without their common start and end."""
    for _ in range(2):
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        same = int(differ.argmax()) if differ.any() else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the sequences have in common, repeats included."""
    (x, n), (y, m) = (np.unique(s, return_counts=True) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def banded_distance(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distances of several pairs at once, looking ``band`` places to either side.

    A result of at most ``band`` is exact; a larger one only says that the distance is larger.
    """
    count, width = len(pairs), 2 * band + 1
    sizes = np.array([(len(a), len(b)) for a, b in pairs])
    longest = int(sizes[:, 0].max(initial=0))
    left = np.zeros((count, longest), np.uint64)
    # Zeros around the second sequence never count as equal, see ``outside``.
    right = np.zeros((count, longest + width), np.uint64)
    for i, (a, b) in enumerate(pairs):
        left[i, : len(a)] = a
        right[i, band : band + min(len(b), longest + band + 1)] = b[: longest + band + 1]
    far = np.int32(1 << 28)
    shift = np.arange(width, dtype=np.int32)
    column = shift - band
    row = np.where(column < 0, far, column)[None].repeat(count, 0).astype(np.int32)
    out = np.full(count, far, np.int32)
    gap = sizes[:, 1] - sizes[:, 0] + band
    active = np.arange(count)
    for i in range(longest + 1):
        column = i + shift - band
        if i:
            outside = (column < 1)[None] | (column[None] > sizes[:, 1:])
            change = row + (left[:, i - 1 : i] != right[:, i - 1 : i - 1 + width])
            change = np.where(outside, far, change)
            change[:, :-1] = np.minimum(change[:, :-1], row[:, 1:] + 1)
            if i <= band:
                change[:, band - i] = i
            row = (np.minimum.accumulate(change - shift, axis=1) + shift).astype(np.int32)
            row[:, column < 0] = far
        done = np.flatnonzero((sizes[:, 0] == i) & (gap >= 0) & (gap < width))
        out[active[done]] = row[done, gap[done]]
        if i % 16 == 0:
            # Distances never shrink again, so pairs beyond the band are given up.
            open_ = (sizes[:, 0] > i) & (row.min(axis=1) <= band)
            if not open_.any():
                break
            if open_.mean() < 0.8:
                active, sizes, gap, row, left, right = (x[open_] for x in (active, sizes, gap, row, left, right))
    return out


def edit_similarities(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """1 - edit distance / longer length of each pair; 0 where it is below ``SIMILARITY``."""
    longer = np.array([max(len(a), len(b), 1) for a, b in pairs])
    limit = np.floor(longer * (1 - SIMILARITY) + 1e-9).astype(np.int64)
    out = np.zeros(len(pairs))
    left = [i for i, (a, b) in enumerate(pairs) if abs(len(a) - len(b)) <= limit[i]]
    rest = {i: trimmed(*pairs[i]) for i in left}
    band = 8
    while left:
        later = []
        left.sort(key=lambda i: len(rest[i][0]))
        while left:
            # Pairs of similar length, as many as fit into a few MB.
            size = max(1, 2_000_000 // ((len(rest[left[-1]][0]) + 1) + 40 * band))
            group, left = left[-size:], left[:-size]
            distances = banded_distance([rest[i] for i in group], band)
            for i, distance in zip(group, distances):
                if distance <= min(band, limit[i]):
                    out[i] = 1 - distance / longer[i]
                # Every word that has no partner costs an edit.
                elif band < limit[i] and (band > 8 or shared_words(*pairs[i]) >= longer[i] - limit[i]):
                    later.append(i)
        left, band = later, min(band * 4, int(limit[later].max(initial=1)))
    return out


def unpacked(values: pd.Series, dtype: type) -> np.ndarray:
    """A row of numbers for each binary value."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1) if len(values) else np.zeros((0, 1), dtype)


def possible_pairs(counts: np.ndarray, words: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts i and j may be near duplicates, by their profiles and numbers of words, and
    the least edits that they need.

    An edit changes the counts of two words at most, so texts whose profiles differ by more
    than the edits allowed are none.
    """
    limit = np.maximum(words[i], words[j]) * (1 - SIMILARITY) + 1e-9
    apart = np.abs(words[i] - words[j])
    possible, edits = apart <= limit, apart.astype(float)
    for at in np.array_split(np.flatnonzero(possible), possible.sum() // 4_000 + 1):
        a, b = counts[i[at]], counts[j[at]]
        differ = np.maximum(a, b) - np.minimum(a, b)
        edits[at] = (differ.sum(axis=1, dtype=np.uint16) + apart[at]) / 2
    return possible & (edits <= limit), edits


def nearest_partners(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """For each text the one it shares most sketches with, among the first texts of its sketches."""
    partners = shared.where("id != low").groupBy("id", "low").agg(F.count("*").alias("n"))
    pairs = partners.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("n", "low"))["low"].alias("b"))
    sides = [texts.select(F.col("id").alias(c), F.col("n_words").alias(f"words_{c}"), F.col("profile").alias(f"profile_{c}")) for c in "ab"]

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = unpacked(pd.concat([batch["profile_a"], batch["profile_b"]]), np.uint8)
            words = pd.concat([batch["words_a"], batch["words_b"]]).to_numpy(np.int64)
            at = np.arange(len(batch))
            yield batch.loc[possible_pairs(counts, words, at, at + len(batch))[0], ["a", "b"]]

    return stored(pairs, "partners").join(sides[0], "a").join(sides[1], "b").mapInPandas(test, "a long, b long")


def possibly_wanted(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``wanted``, and some others with a doc_id of the same slot.

    The slots that are in use are sent to all machines as one map of ``SLOTS`` bits, whatever the
    number of documents, so most other texts need not be shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)) + 1
    place = F.bitmap_bit_position(slot)
    used = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return documents.join(
        F.broadcast(used), (F.bitmap_bucket_number(slot) == F.col("part")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi"
    )


def with_texts(rows: DataFrame, texts: DataFrame, documents: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the texts whose ids are in ``columns``, as columns text_<name>."""
    ids = rows.select(F.explode(F.array(*columns)).alias("id")) if len(columns) > 1 else rows.select("id")
    # Written first, as its size decides whether all documents have to be shuffled.
    wanted = stored(ids.distinct().join(texts.select("id", "doc_id", "digest"), "id"), "wanted-texts")
    bodies = stored(
        possibly_wanted(documents.select(F.col("doc_id").cast("long"), "text"), wanted).join(wanted, "doc_id")
        .where(text_digest() == F.col("digest")).select("id", "text"),
        "candidate-texts",
    )
    for name in columns:
        rows = rows.join(bodies.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
    return rows


def hashed_words(ids: pd.Series, texts: pd.Series) -> dict[int, np.ndarray]:
    """The word hashes of each text, by its id."""
    texts = pd.Series(texts.to_numpy(), ids.to_numpy())
    texts, words = texts[~texts.index.duplicated()], {}
    for part in text_slices(pa.array(texts, pa.large_string())):
        flat, lengths = word_hashes(part)
        own = np.split(flat, np.cumsum(lengths)[:-1])
        words.update(zip(texts.index[len(words) : len(words) + len(own)], own))
    return words


def similar_pairs(pairs: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose texts are near duplicates."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = hashed_words(pd.concat([batch["a"], batch["b"]]), pd.concat([batch["text_a"], batch["text_b"]]))
            found = edit_similarities([(words[a], words[b]) for a, b in zip(batch["a"], batch["b"])])
            yield batch.loc[found >= SIMILARITY, ["a", "b"]]

    return pairs.mapInPandas(align, "a long, b long")


def open_members(shared: DataFrame, texts: DataFrame, linked: DataFrame) -> DataFrame:
    """The texts of all sketches that still have several classes, dealt into groups to compare.

    The texts of a frequent sketch are dealt by their number of words, as near duplicates differ
    by a fifth at most, and then into blocks, of which each two make a group.
    """
    classes = shared.select("sketch", "place", "id", "n").join(linked.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "id"))
    of_sketch = Window.partitionBy("sketch")
    mixed = classes.withColumn("mixed", F.min("component").over(of_sketch) < F.max("component").over(of_sketch)).where("mixed")
    size = F.floor(F.log("n_words") / F.log(F.lit(1 / SIMILARITY)))
    sizes = F.when(F.col("n") > BLOCK, F.array(size, size + 1)).otherwise(F.array(F.lit(0).cast("long")))
    blocks = F.ceil(F.col("n") / BLOCK)
    return (
        stored(mixed.drop("mixed"), "mixed-sketches").join(texts.select("id", "n_words", "profile", "marks"), "id")
        .select("*", F.posexplode(sizes).alias("smaller", "size"))
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("key", F.xxhash64("sketch", "size", F.least("block", "other"), F.greatest("block", "other")))
        # Texts with the same side are compared elsewhere: two of a smaller size, or of one block.
        .withColumn("side", F.when(F.col("block") != F.col("other"), F.col("block")))
        .select("key", "place", "id", "component", "n_words", "profile", "marks", "smaller", "side")
    )


def grouped_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Places i and j of texts in different classes that may be similar, and the edits they need.

    ``group`` is sorted by key. A pair counts only in the first of the sketches it shares.
    """
    key, component, place = (group[c].to_numpy() for c in ("key", "component", "place"))
    smaller, side = group["smaller"].to_numpy(), group["side"].to_numpy(float)
    counts, marks, words = unpacked(group["profile"], np.uint8), unpacked(group["marks"], np.uint32), group["n_words"].to_numpy(np.int64)
    at, lag, found = np.arange(len(key)), 1, [pd.DataFrame({"i": [], "j": [], "edits": []}, dtype=np.int64)]
    while len(at := at[at + lag < len(key)]) and len(at := at[key[at] == key[at + lag]]):
        i = at[(component[at] != component[at + lag]) & (smaller[at] + smaller[at + lag] < 2) & (side[at] != side[at + lag])]
        possible, edits = possible_pairs(counts, words, i, i + lag)
        i, edits = i[possible], edits[possible]
        first = (marks[i] == marks[i + lag]).argmax(axis=1) == place[i]
        found.append(pd.DataFrame({"i": i[first], "j": i[first] + lag, "edits": edits[first]}))
        lag += 1
    return pd.concat(found, ignore_index=True)


def remaining_links(documents: DataFrame, shared: DataFrame, texts: DataFrame, linked: DataFrame) -> DataFrame:
    """Links (a, b) between near duplicates that share a sketch but are in different classes.

    First the groups are compared by profiles. Only texts with a possible partner go on, each
    with its text, and are aligned within their group. Pairs that others have linked by then are
    left out, so a group returns fewer links than it has texts.
    """

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="task").sort_values("key", ignore_index=True)
        pairs = grouped_pairs(group)
        return group.iloc[np.unique(pairs[["i", "j"]])]

    def align(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        words, ids = hashed_words(group["id"], group["text_id"]), group["id"].to_numpy()
        pairs = grouped_pairs(group).sort_values("edits")
        label, links = pd.factorize(group["component"])[0], []
        while len(pairs):
            i, j = pairs[["i", "j"]].to_numpy()[:ALIGNED].T
            found = edit_similarities([(words[ids[a]], words[ids[b]]) for a, b in zip(i, j)]) >= SIMILARITY
            for a, b in zip(i[found], j[found]):
                if label[a] != label[b]:
                    links.append((ids[a], ids[b]))
                    label[label == label[b]] = label[a]
            pairs = pairs[ALIGNED:]
            pairs = pairs[label[pairs["i"]] != label[pairs["j"]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    def dealt(rows: DataFrame, tasks: int) -> GroupedData:
        return rows.withColumn("task", F.pmod("key", F.lit(tasks))).repartition(tasks, "task").groupBy("task")

    rows = open_members(shared, texts, linked)
    members = rows.schema.simpleString()[len("struct<") : -1]
    tasks = shared.count() // DEALT + 1
    possible = stored(dealt(rows, tasks).applyInPandas(keep, members.replace(":", " ")), "possible-texts")
    tasks = possible.count() // (ALIGNED // 10) + 1
    return dealt(with_texts(possible, texts, documents, ["id"]), tasks).applyInPandas(align, "a long, b long")


def linked_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of each text that has near duplicates: columns node and component, ids.

    ``texts`` has a row for each different text: id, digest, doc_id of one of its documents,
    sketches and their marks, n_words and profile.
    """
    of_sketch = Window.partitionBy("sketch")
    members = texts.select("id", F.posexplode("sketches").alias("place", "sketch"))
    members = members.withColumn("n", F.count("*").over(of_sketch)).withColumn("low", F.min("id").over(of_sketch))
    shared = stored(members.where("n > 1"), "shared-sketches")
    pairs = stored(nearest_partners(shared, texts), "candidates")
    similar = stored(similar_pairs(with_texts(pairs, texts, documents, ["a", "b"])), "similar")
    linked = components(similar)
    more = stored(remaining_links(documents, shared, texts, linked), "similar")
    return linked if more.isEmpty() else components(linked.toDF("a", "b").union(more))


def text_digest() -> Column:
    return F.unhex(F.md5(F.encode("text", "utf-8")))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document: the smallest doc_id among its copies and near copies.

    Columns doc_id, class_id, and class_size, the number of documents in the class. Documents
    with null text are their own class.
    """
    sketched = stored(sketch_texts(documents), "sketches")
    own = ("sketches", "marks", "n_words", "profile")
    distinct = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *(F.first(c).alias(c) for c in own))
    texts = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "texts")
    linked = linked_texts(documents, texts)
    counted = texts.select("id", "digest", "doc_id", "n")
    classes = label_rows(sketched.select("doc_id", "digest"), counted, linked, "id", "class_id", key="digest")
    alone = documents.where("text is null").select(F.col("doc_id").cast("long"), F.col("doc_id").cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return classes.select("doc_id", "class_id", "class_size").union(alone)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
