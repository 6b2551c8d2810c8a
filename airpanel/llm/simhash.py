"""Near-duplicate texts by SimHash fingerprints, compared through covering locality-sensitive hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm import rolling
from airpanel.llm.shared import connected, nearest_root, paired_blocks, text_bytes
from airpanel.session import ensure_checkpoint_dir

_SEED = 42
_BLOCK_ROWS = 1024


def _majority_bits(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the hashes."""
    total = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255 * 256):  # sums of up to 255 rows fit a byte
        bits = np.unpackbits(hashes[part : part + 255 * 256].view(np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        total += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += bits[whole:].sum(axis=0, dtype=np.int64)
    return np.packbits(total * 2 > len(hashes)).view(np.uint64)[0]


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    begin, end = rolling.word_bounds(np.frombuffer(line + b" ", np.uint8))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], _SEED) for a, b in zip(begin[: len(begin) - last].tolist(), end[last:].tolist())]
    return int(_majority_bits(np.array(hashes, np.uint64)).astype(np.int64))


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over all word shingles of a text, repeats included; a text without words has 0.

    Words are split at ASCII white space and A-Z are lower-cased. A text with fewer words than a shingle
    counts as one shingle.
    """
    @F.pandas_udf("long")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in text_bytes(texts)], dtype="int64")

    return found(text)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 bit masks such that any ``radius`` bits lie outside at least one of them.

    Every bit gets a nonzero vector of radius+1 bits. A mask belongs to a nonzero vector too and holds the
    bits whose vectors have an odd product with it. Some vector has even products with any ``radius`` others.
    """
    count = (1 << (radius + 1)) - 1
    masks = [sum(1 << bit for bit in range(64) if ((bit % count + 1) & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_within(radius: int):
    """Maps rows with the members of one pair of blocks to links that connect what lies within the radius."""
    def run(frames):
        for frame in frames:
            out = []
            for node, code in zip(frame["nodes"], frame["codes"]):
                node, code = np.asarray(node), np.asarray(code, np.int64).view(np.uint64)
                strips = np.split(code, range(256, len(code), 256))
                root = nearest_root(np.concatenate([np.bitwise_count(s[:, None] ^ code) <= radius for s in strips]))
                far = root != np.arange(len(root))
                out.append(np.stack([node[far], node[root[far]]]))
            a, b = np.concatenate(out, axis=1) if out else ([], [])
            yield pd.DataFrame({"a": a, "b": b})
    return run


def link_fingerprints(codes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints (``node``, ``code``) that connect
    exactly those groups in which a chain of fingerprints differs by at most ``radius`` bits a step."""
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("part"))
                       for i, m in enumerate(covering_masks(radius))])
    dealt = codes.select("node", "code", F.inline(tables))
    met = paired_blocks(dealt, ["mask", "part"], "code", _BLOCK_ROWS)
    groups = met.groupBy("mask", "part", "_i", "_j").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("code").alias("codes")).where(F.size("nodes") > 1)
    return groups.select("nodes", "codes").mapInPandas(_links_within(radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, its ``fingerprint`` and ``component_id``, the smallest key that is
    reachable through fingerprints differing by at most ``radius`` bits, itself included.

    Keys are integers. Texts without words share fingerprint 0 and are linked like others. Documents with a
    null key are grouped too, with null as component where no member has a key. An empty table gives an empty result.
    """
    coded = documents.select(F.col(key).cast("long").alias(key), fingerprint(F.col(text), shingle).alias("code"))
    ensure_checkpoint_dir(documents.sparkSession)
    coded = coded.checkpoint()  # texts are read once
    nodes = coded.groupBy("code").agg(F.min(key).alias("node"))
    groups = connected(link_fingerprints(nodes.where("node is not null"), radius))
    found = nodes.join(groups, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return coded.join(found, "code").select(key, F.col("code").alias("fingerprint"), "component_id")
