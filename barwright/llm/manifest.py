"""A manifest that proves which documents a data set holds: one hash tree per source, and one over the sources.

Every node is labelled with the interval of leaf places that it covers. An ancestor's interval contains the
node's own, so that both lie in the same bucket of the ancestor's width; what a parent's interval has beside
the node's own are the siblings. With them, one document can be checked against the root hash alone.

Trees are built and read in bands of a few levels. A band's nodes below one ancestor are a small group, however
many documents a source has.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.ranks import rank_rows
from barwright.session import checkpoint_root

FAN_OUT = 3
BAND = 6

_NODE = "tree string, size long, level int, low long, high long, digest string"
_PATH = "tree string, size long, low long, name string, digest string, top string, path string, folded string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values, each after its length in bytes and a colon; a null is one hyphen."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: pa.Table) -> pa.Table:
    """The nodes of the next ``BAND`` levels over neighbouring nodes of one level, up to the tree's top."""
    nodes = nodes.sort_by("low")
    tree, size, level = (nodes.column(c)[0].as_py() for c in ("tree", "size", "level"))
    lows, digests = nodes.column("low").to_pylist(), nodes.column("digest").to_pylist()
    out = []
    for above in range(level + 1, level + BAND + 1):
        if FAN_OUT ** (above - 1) >= size:
            break
        digests = [_digest(*digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]
        lows = lows[::FAN_OUT]
        out += [(tree, size, above, low, min(low + FAN_OUT**above, size), digest) for low, digest in zip(lows, digests, strict=True)]
    names = ("tree", "size", "level", "low", "high", "digest")
    types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table({n: pa.array([row[i] for row in out], t) for i, (n, t) in enumerate(zip(names, types, strict=True))})


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``size``, ``low``, ``digest``): ``level`` from 0, and the leaf places
    from ``low`` to before ``high`` that each covers.

    Every ``FAN_OUT`` neighbours, the last ones of a level perhaps fewer, become one node until a single one is left."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    base = leaves.select("tree", "size", F.lit(0).alias("level"), "low", (F.col("low") + 1).alias("high"), "digest")
    nodes, level = base, 0
    while FAN_OUT**level < largest:
        bucket = F.expr(f"low div {FAN_OUT ** (level + BAND)}L")
        above = base.where(F.col("size") > FAN_OUT**level).groupBy("tree", bucket).applyInArrow(_parents, _NODE).checkpoint()
        level += BAND
        nodes, base = nodes.union(above), above.where(F.col("level") == level)
    return nodes


def _fold(digest: str, path: str) -> str:
    """The root's hash by a leaf's hash and the siblings on the way up."""
    for step in path.split("/") if path else ():
        left, right = step.split("*")
        digest = _digest(left, digest, right)
    return digest


def _paths(rows: pa.Table) -> pa.Table:
    """The siblings of a bucket's lowest nodes on the way to its only ancestor (the row with a path), and from there on."""
    rows = rows.sort_by([("level", "descending"), ("low", "ascending")]).to_pylist()
    start = rows[-1]["level"]
    (end,) = (r for r in rows if r["path"] is not None)
    at = {(r["level"], r["low"]): r["digest"] for r in rows if r["path"] is None}
    out = []
    for own in rows:
        if own["path"] is None and own["level"] == start:
            steps = []
            for level in range(start, start + BAND):
                width = FAN_OUT**level
                if width >= own["size"]:
                    break
                # The parent's interval without the node's own is what the siblings cover.
                low, parent = own["low"] // width * width, own["low"] // (width * FAN_OUT) * width * FAN_OUT
                left = [at[level, i] for i in range(parent, low, width)]
                right = [at[level, i] for i in range(low + width, min(parent + width * FAN_OUT, own["size"]), width)]
                steps.append(f"{''.join(left)}*{''.join(right)}")
            path = "/".join(steps + ([end["path"]] if end["path"] else []))
            out.append((own["tree"], own["size"], own["low"], own["name"], own["digest"], end["digest"], path,
                        None if own["shown"] is None else _fold(own["shown"], path)))
    names = ("tree", "size", "low", "name", "digest", "top", "path", "folded")
    return pa.table({n: pa.array([row[i] for row in out], pa.int64() if n in ("size", "low") else pa.string()) for i, n in enumerate(names)})


def attach_paths(leaves: DataFrame, nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Each leaf (``tree``, ``size``, ``low``, ``digest``, ``name``, ``shown``) with its tree's ``top`` hash and the ``path`` to the root.

    A path has one step per level, joined by ``/``: the hashes of the siblings on the left, ``*``, and those on the right.
    ``tops`` (``tree``, ``size``, ``digest``, ``path``) say how it goes on from each tree's top. ``folded`` is the root's hash
    as it follows from ``shown`` in the leaf's place."""
    def rows(table: DataFrame, **other: Column) -> DataFrame:
        """The table's columns that ``_paths`` reads, null where it has none."""
        return table.select("tree", "size", "low", *[other.get(c, F.lit(None).cast(t)).alias(c) for c, t in (
            ("level", "int"), ("digest", "string"), ("name", "string"), ("shown", "string"), ("path", "string"))])

    digest, path, name, shown = (F.col(c) for c in ("digest", "path", "name", "shown"))
    largest, start = tops.agg(F.max("size")).first()[0] or 0, 0
    while FAN_OUT ** (start + BAND) < largest:
        start += BAND
    found = None
    for start in range(start, -1, -BAND):
        end = start + BAND
        # Trees whose top lies in this band begin here; the others go on from the band above.
        begin = tops.where((F.col("size") <= FAN_OUT**end) & (F.col("size") > (FAN_OUT**start if start else 0)))
        parts = [rows(begin.withColumn("low", F.lit(0).cast("long")), level=F.lit(end), digest=digest, path=path),
                 rows(nodes.where(F.col("level").between(max(start, 1), end - 1) & (F.col("size") > FAN_OUT**start)), level=F.col("level"), digest=digest)]
        if start == 0:
            parts.append(rows(leaves, level=F.lit(0), digest=digest, name=name, shown=shown))
        if found is not None:
            parts.append(rows(found, level=F.lit(end), digest=F.col("top"), path=path))
        found = reduce(DataFrame.union, parts).groupBy("tree", F.expr(f"low div {FAN_OUT**end}L")).applyInArrow(_paths, _PATH)
    return found


def verify_documents(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Prove every document of a manifest's data set, and check a copy of it against the root.

    Both tables have ``doc_id`` (unique and not null), ``source``, ``lang``, ``n_chars`` and ``text``; other columns are ignored. Nulls differ
    from empty texts, and documents without a source have a tree of their own, before the others. Returns per document
    its ``leaf`` hash, its source's ``subroot``, the ``root``, the ``path`` of siblings between them (see ``attach_paths``), ``folded_root``, which
    follows from the copy's document and the path, and ``verified``, whether that is the root. A document that the copy lacks is not
    verified and has no folded root; documents that only the copy has are left out."""
    checkpoint_root(documents.sparkSession)
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    # "=" keeps an empty source apart from none; the order of the names is that of the sources, byte by byte.
    own = documents.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_digest(*fields).alias("digest"))
    shown = copy.select("doc_id", leaf_digest(*fields).alias("shown"))
    leaves = rank_rows(own.join(shown, "doc_id", "left"), "tree", "doc_id").withColumn("name", F.col("doc_id").cast("string"))
    nodes = build_nodes(leaves)
    subroots = nodes.where((F.col("low") == 0) & (F.col("high") == F.col("size")))
    sources = rank_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("size").alias("leaves"),
                                        F.lit(None).cast("string").alias("shown")), "tree", "name")
    upper = build_nodes(sources)
    root = upper.where((F.col("low") == 0) & (F.col("high") == F.col("size")))
    above = attach_paths(sources, upper, root.withColumn("path", F.lit("")))
    tops = above.join(sources.select("name", "leaves"), "name").select(
        F.col("name").alias("tree"), F.col("leaves").alias("size"), "digest", "path", F.col("top").alias("root")).checkpoint()
    root = tops.select("root").first()
    proved = attach_paths(leaves, nodes, tops)
    return proved.select(F.col("name").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                         F.lit(root and root[0]).cast("string").alias("root"), "path", F.col("folded").alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
