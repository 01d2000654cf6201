"""Documents that share most of their word n-grams.

Every document becomes its set of five-word shingles; documents with the same
set form a class. MinHash signatures of the classes are cut into labels, and
all labels of one kind are sorted: a prefix tree in which similar classes
lie side by side. Classes whose labels share a long beginning meet first.
Shorter beginnings are then taken in, until the similarities of those that met
say that few similar pairs can have been missed.

A node of a tree links its classes to its first one, never pair by pair, and
linked classes form candidate groups. Within a group the exact similarity of
all pairs is then computed block by block as matrix products inside tasks,
which emit one row per class: how many links it has, and one link that
holds its group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.llm.rows import row_identity, written
from seqtally.llm.texts import mixed, shingle_hashes
from seqtally.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8  # hashes in a label
SHORTEST = 4  # hashes that must agree in any case; a pair at the threshold meets with 99.98%
MARGIN = 0.05  # pairs this far below the threshold still count in the estimate, which makes it careful
TARGET_RECALL = 0.995
BLOCK_SHINGLES = 1_000_000  # of one side of a comparison, on average
BLOCK_CLASSES = 2_000

HASH = np.dtype(">u4")  # bytes then sort like numbers
_FACTORS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def meeting_chance(similarity: float | np.ndarray, length: int) -> float | np.ndarray:
    """Probability that two sets share the first ``length`` hashes of a label in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def prefix_length(met: list[tuple[int, int, int]], recall: float) -> int:
    """The longest prefix at which enough of the classes with a similar one met it.

    ``met`` counts such classes by the length of the longest prefix that they share with a similar one, and by
    how many hashes of the two signatures agree. ``meeting_chance`` says how many more
    share not even the shortest prefix.
    """
    expected = sum(n / meeting_chance(equal / (TREES * DEPTH), SHORTEST) for _, equal, n in met)
    for length in range(DEPTH, SHORTEST, -1):
        if met and sum(n for shared, _, n in met if shared >= length) >= recall * expected:
            return length
    return SHORTEST


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Signature of a set: for each of the hash functions, the upper half of the least value."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 2048):
        part = shingles[None, first : first + 2048] * _FACTORS[:, None]
        least = np.minimum(least, part.min(axis=1))
    return (least >> np.uint64(32)).astype(HASH)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_hashes(text, SHINGLE_WORDS)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
            rows.append((int.from_bytes(digest, "little", signed=True), len(shingles), min_hashes(shingles).tobytes()))
        yield pd.concat(
            [batch[["row_key", "doc_id"]], pd.DataFrame(rows, columns=["class", "shingles", "signature"], index=batch.index)], axis=1
        )


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a sorted stretch of labels: each class to the first one of its node, at every prefix length.

    A link is left out if a longer prefix gives the same. The first and the last node of
    each length may go on in other stretches, so their prefixes are named, too.
    """
    lengths = np.arange(SHORTEST, DEPTH + 1)
    last, first = None, np.zeros(len(lengths), np.int64)  # the label before, and the first class of its nodes
    names = ["length", "class", "first", "prefix"]
    for batch in batches:
        if not len(batch):
            continue
        labels = np.frombuffer(b"".join(batch["label"]), np.uint8).reshape(len(batch), -1)
        classes = batch["class"].to_numpy()
        before = np.vstack([labels[:1] if last is None else last, labels[:-1]])
        same = (labels == before).reshape(len(batch), -1, 4).all(axis=2)  # the tree's number, then the hashes
        shared = np.logical_and.accumulate(same, axis=1).sum(axis=1) - 1
        rows = []
        longer = np.full(len(batch), -1)
        for i in range(len(lengths) - 1, -1, -1):
            begins = shared < lengths[i]
            if last is None:
                begins[0] = True
            at = np.maximum.accumulate(np.where(begins, np.arange(len(batch)), -1))
            hub = np.where(at < 0, first[i], classes[at])
            linked = (hub != classes) & (hub != longer)
            rows.append(pd.DataFrame({"length": lengths[i], "class": classes[linked], "first": hub[linked], "prefix": None}))
            if last is None:
                rows.append(_open_node(lengths[i], labels[0], classes[0]))
            longer, first[i] = hub, hub[-1]
        last = labels[-1:]
        yield pd.concat(rows)[names]
    if last is not None:
        yield pd.concat([_open_node(n, last[0], hub) for n, hub in zip(lengths, first)])[names]


def _open_node(length: int, label: np.ndarray, hub: int) -> pd.DataFrame:
    return pd.DataFrame({"length": [length], "class": [hub], "first": [hub], "prefix": [label[: 4 * (length + 1)].tobytes()]})


def _equal_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many hashes of two signatures agree."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c]), HASH).reshape(len(batch), TREES * DEPTH) for c in "ab")
        yield pd.DataFrame({"u": batch["u"], "length": batch["length"], "equal": (a == b).sum(axis=1)})


def _forest_links(classes: DataFrame) -> DataFrame:
    """(length, u, v): classes that share a prefix of ``length`` hashes in some tree."""
    number = lambda t: F.unhex(F.lpad(F.hex(t), 8, "0"))
    label = lambda t: F.concat(number(t), F.substring("signature", t * DEPTH * 4 + 1, F.lit(DEPTH * 4)))
    trees = classes.select("class", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), label)).alias("label"))
    # Equal labels are told apart by class, so that even a very common one is spread over tasks.
    ordered = trees.repartitionByRange("label", "class").sortWithinPartitions("label", "class")
    found = written(ordered.mapInPandas(_neighbours, "length int, class bigint, first bigint, prefix binary"), "forest")
    nodes = found.where("prefix IS NOT NULL").groupBy("length", "prefix").agg(F.min("first").alias("v"), F.collect_set("first").alias("u"))
    across = nodes.select("length", F.explode("u").alias("u"), "v").where("u != v")
    inside = found.where("prefix IS NULL").select("length", F.col("class").alias("u"), F.col("first").alias("v"))
    return inside.unionByName(across).groupBy("u", "v").agg(F.max("length").alias("length"))


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["hashes"] = [shingle_hashes(text, SHINGLE_WORDS).tobytes() for text in batch.pop("text")]
        yield batch


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of elements that each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # an element of one set only is never shared
    number = np.cumsum(common) - 1
    used = common[column]
    owner, column = owner[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32 if len(column) < 1 << 24 else np.float64)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def _verify(similarity: float):
    def verify(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.drop_duplicates("class").reset_index(drop=True)
        sets = [np.frombuffer(h, np.uint64) for h in unit["hashes"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = _shared_counts(sets)
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if unit["low"].iloc[0] != unit["high"].iloc[0]:  # pairs within a block belong to that block's own unit
            block = unit["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        links = linked @ unit["copies"].to_numpy(np.float64)
        ids = unit["class"].to_numpy()
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pd.DataFrame({"class": ids, "links": links.astype(np.int64), "root": root})

    return verify


def similar_documents(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = TARGET_RECALL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: row_key, doc_id, class_id, group_id, n_links, first.

    ``n_links`` counts the other documents whose shingle sets have at least
    this Jaccard similarity, copies included. ``group_id`` is the smallest id
    among all documents connected by such links, ``class_id`` the smallest
    among those with the same shingles. ``first`` marks the document that
    stands for its group. Texts without words (null, empty or punctuation)
    have the same, empty set. Rows that agree in id and text share a
    ``row_key`` (``rows.row_identity``).
    """
    source = docs.select(
        row_identity(id_column, text_column).alias("row_key"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    signed = source.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _sign, "row_key bigint, doc_id string, class bigint, shingles int, signature binary"
    )
    signed = written(signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType)), "signatures")
    ids = signed.select("row_key", "doc_id", "class")
    classes = signed.groupBy("class").agg(
        F.min("row_key").alias("row_key"), F.count("row_key").alias("copies"), F.first("shingles").alias("shingles"),
        F.first("signature").alias("signature"),
    )
    classes = written(classes, "classes")

    links = written(_forest_links(classes), "prefix-links")
    signature = lambda of, name: classes.select(F.col("class").alias(of), F.col("signature").alias(name))
    pairs = links.join(signature("u", "a"), "u").join(signature("v", "b"), "v").select("u", "length", "a", "b")
    agreed = pairs.mapInPandas(_equal_hashes, "u bigint, length int, equal int")
    nearest = agreed.where(F.col("equal") >= (similarity - MARGIN) * TREES * DEPTH).groupBy("u").agg(
        F.max(F.struct("length", "equal")).alias("best")
    )
    # At most one row per length and number of equal hashes.
    length = prefix_length([tuple(row) for row in nearest.groupBy("best.length", "best.equal").count().collect()], recall)
    met = links.where(F.col("length") >= length).select("u", "v")
    candidates = connected_components(met)
    members = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    members = members.select(F.col("node").alias("class"), F.col("root").alias("candidates")).join(
        classes.drop("signature"), "class"
    )
    blocks = members.groupBy("candidates").agg(
        F.ceil(F.greatest(F.sum("shingles") / BLOCK_SHINGLES, F.count("class") / BLOCK_CLASSES, F.lit(1))).cast("int").alias("blocks")
    )
    members = members.join(blocks, "candidates").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    texts = source.select("row_key", "text").join(
        members.select("row_key", "class", "copies", "candidates", "block", "blocks"), "row_key"
    )
    hashed = texts.mapInPandas(
        _shingled, "row_key bigint, class bigint, copies bigint, candidates bigint, block int, blocks int, hashes binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = hashed.select("class", "copies", "candidates", "block", "hashes", other.alias("other")).select(
        "class", "copies", "candidates", "block", "hashes", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    verified = written(
        units.groupBy("candidates", "low", "high").applyInPandas(_verify(similarity), "class bigint, links bigint, root bigint"),
        "links",
    )
    linked = connected_components(verified.select(F.col("class").alias("u"), F.col("root").alias("v")))
    groups = linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
    links = verified.groupBy("class").agg(F.sum("links").alias("links"))
    of_class = (
        ids.groupBy("class")
        .agg(F.min(F.struct("doc_id", "row_key")).alias("class_first"), F.count("class").alias("copies"))
        .join(groups.select(F.col("node").alias("class"), "root"), "class", "left")
        .join(links, "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    of_group = of_class.groupBy("root").agg(F.min("class_first").alias("group_first"))
    of_class = of_class.join(of_group, "root").select(
        "class", "class_first", "group_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return ids.join(of_class, "class").select(
        "row_key",
        "doc_id",
        F.col("class_first.doc_id").alias("class_id"),
        F.col("group_first.doc_id").alias("group_id"),
        "n_links",
        (F.col("row_key") == F.col("group_first.row_key")).alias("first"),
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return similar_documents(tables.load(spark, folder, "documents")).drop("row_key")
