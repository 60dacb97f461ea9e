"""How far the word use of sources lies apart, by row-wise sparse accumulation.

Every group of documents (a language and a source) gives each kept term of its
language a probability, smoothed so that absent terms have one too.  Two groups
diverge by the sum of ``(p - q)^2 / (p + q)`` over all terms.  Most terms are absent
from most groups and then have the group's baseline probability.  So the sums start
from baselines, and only terms that both groups hold correct them: each group runs
through its terms, looks up in the term-major index which peers hold a term, and adds
the corrections to one dense row with a cell for each peer.  No pair of postings is
ever stored or shuffled.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import read_table, store

#: Postings (a term in a group) that one task accumulates at a time, about.
BLOCK_POSTINGS = 500_000

#: Lower-cases ASCII letters and turns every other ASCII character into a blank.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of non-null texts: the text of each, its place among the distinct terms, and these.

    A term is a run of ASCII letters and non-ASCII characters; only A to Z are lower-cased.
    """
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES) if data else b"")
    words = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated], offset=texts.offset)
    )
    owner, held = pc.list_parent_indices(words), pc.list_flatten(words).dictionary_encode()
    code, distinct = held.indices.to_numpy(), held.dictionary
    # Blanks at the ends of a text leave empty words.
    real = code != distinct.index("").as_py()
    return owner.to_numpy()[real].astype(np.int64), code[real].astype(np.int64), distinct


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; an empty term stands for the group itself."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        owner, code, distinct = split_terms(batch.column("text"))
        size = max(len(distinct), 1)
        cells, n = np.unique(group[owner] * size + code, return_counts=True)
        in_texts = np.unique(owner * size + code)
        _, docs = np.unique(group[in_texts // size] * size + in_texts % size, return_counts=True)
        groups = np.unique(group)
        where = np.concatenate([cells // size, groups])
        terms = pa.concat_arrays([distinct.take(pa.array(cells % size)), pa.array([""] * len(groups), distinct.type)])
        yield pa.RecordBatch.from_arrays(
            [
                lang.dictionary.take(pa.array(where // len(source.dictionary))),
                source.dictionary.take(pa.array(where % len(source.dictionary))), terms,
                *(pa.array(np.concatenate([counts, 0 * groups])) for counts in (n, docs)),
            ],
            schema=_COUNTS,
        )


def term_index(docs: DataFrame, min_documents: int) -> DataFrame:
    """The terms that a language keeps, each with the sources that hold it.

    Returns ``lang``, ``term``, ``docs``, and the lists ``sources`` and ``counts``.  The
    empty term lists all sources of a language.
    """
    read = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return (
        docs.select(*read).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        # Tasks have added up their own counts.  Dealt out by term, both sums below need no further shuffle.
        .repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
        .where((F.col("docs") >= min_documents) | (F.col("term") == ""))
    )


def smoothed(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """One plus the billionth parts that ``n + 2`` is of ``total + 2 * terms``, rounded down.

    The division goes on three digits at a time, so it is exact for counts up to 10^15.
    """
    whole = np.maximum(total + 2 * terms, 1)
    parts, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + more
    return parts + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term with probabilities ``p`` and ``q`` adds."""
    return (p - q) * (p - q) // (p + q)


def accumulate(owner: np.ndarray, term: np.ndarray, p: np.ndarray, base: np.ndarray) -> Iterator[np.ndarray]:
    """For each group, its divergence from every group over the terms of one block.

    Args:
        owner, term, p: the postings in the order of terms: group, term and
            probability; groups and terms are numbered from 0.
        base: each group's probability of terms that it doesn't hold.
    """
    peers, n_terms = len(base), int(term.max(initial=-1)) + 1
    held = np.bincount(owner, minlength=peers)
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    by_owner = np.argsort(owner, kind="stable")
    rows = np.searchsorted(owner[by_owner], np.arange(peers + 1))
    # Terms of a group with equal probabilities are taken together against a baseline.
    alike, times = np.unique((owner << 31) | p, return_counts=True)
    alike_owner, alike_p = alike >> 31, alike & (2**31 - 1)
    alike_rows = np.searchsorted(alike_owner, np.arange(peers + 1))
    for group in range(peers):
        between = divergence(base[group], base)
        row = (n_terms - held[group] - held) * between
        np.add.at(row, alike_owner, times * divergence(alike_p, base[group]))
        for start in range(alike_rows[group], alike_rows[group + 1], 4096):
            part = slice(start, min(start + 4096, alike_rows[group + 1]))
            row += times[part] @ divergence(alike_p[part, None], base)
        own = by_owner[rows[group] : rows[group + 1]]
        sizes = starts[term[own] + 1] - starts[term[own]]
        # Positions in the index of all holders of the group's terms.
        at = np.repeat(starts[term[own]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        peer, q, mine = owner[at], p[at], np.repeat(p[own], sizes)
        both = divergence(mine, q) - divergence(mine, base[peer]) - divergence(base[group], q) + between[peer]
        np.add.at(row, peer, both)
        yield row


def typical_terms(
    owner: np.ndarray, term: np.ndarray, p: np.ndarray, q: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` postings of each group that lift a term most above its probability ``q`` overall."""
    value = divergence(p, q)
    order = np.lexsort((term, -value, owner))
    order = order[p[order] > q[order]]
    first = np.searchsorted(owner[order], owner[order])
    best = order[np.arange(len(order)) - first < top]
    return best, value[best]


def audit_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Which sources of a language use words differently, and the words that set each one apart.

    Args:
        docs: ``text``, ``lang`` and ``source``; other columns are ignored.  Null
            values count as empty; repeated rows count each time.
        min_documents: a language keeps the terms that so many of its documents hold.
        top_terms: terms reported for each group.

    Returns:
        ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 for
        each group and part, highest value first, then by item).  In part ``pair``
        the items are all other sources of the language, in part ``term`` terms that
        the group uses more than the language does.  Groups without a kept term have
        no rows in part ``term``; a source alone in its language has none in ``pair``.
        Empty input: no rows.
    """
    index = store(term_index(docs, min_documents), "term_index")
    kept = index.where("term != ''")
    postings = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
    totals = postings.groupBy("lang", F.col("held.sources").alias("source")).agg(F.sum("held.counts").alias("total"))
    # Totals of the whole language stand beside those of its sources, under a null source.
    sizes = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("total"),
        F.sum(F.size("sources")).alias("postings"),
    )
    groups = store(
        index.where("term = ''").select("lang", F.explode("sources").alias("source"))
        .join(totals, ["lang", "source"], "left").join(sizes.select("lang", "terms"), "lang", "left")
        .unionByName(sizes.select("lang", F.lit(None).cast("string").alias("source"), "total", "terms"))
        .fillna(0, ["total", "terms"]),
        "term_groups",
    )
    n_blocks = 1 + (sizes.agg(F.sum("postings")).first()[0] or 0) // BLOCK_POSTINGS
    blocks = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    block = F.pmod(F.xxhash64("term"), F.lit(n_blocks).cast("long")).alias("block")

    def audit(terms: pa.Table, groups: pa.Table) -> pa.Table:
        terms, groups = terms.sort_by("term").combine_chunks(), groups.sort_by("source").combine_chunks()
        whole = pc.is_null(groups["source"])
        own = groups.filter(pc.invert(whole))
        sources, total = own["source"].combine_chunks(), own["total"].to_numpy()
        n_terms = int(own["terms"][0].as_py())
        lists, counts = (terms[c].combine_chunks() if terms.num_rows else pa.array([], pa.list_(kind))
                         for c, kind in (("sources", pa.string()), ("counts", pa.int64())))
        term = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
        owner = pc.index_in(lists.flatten(), sources).to_numpy(zero_copy_only=False).astype(np.int64)
        n = counts.flatten().to_numpy()
        p = smoothed(n, total[owner], n_terms)
        rows = list(accumulate(owner, term, p, smoothed(0 * total, total, n_terms)))
        lang_total = groups.filter(whole)["total"].to_numpy().sum()
        overall = smoothed(np.bincount(term, n, terms.num_rows).astype(np.int64), lang_total, n_terms)
        best, value = typical_terms(owner, term, p, overall[term], top_terms)
        peers = len(sources)
        everyone = np.arange(peers)
        return pa.table({
            "lang": pa.array([groups["lang"][0].as_py()] * (peers**2 + len(best)), pa.string()),
            "source": sources.take(pa.array(np.concatenate([np.repeat(everyone, peers), owner[best]]))),
            "part": pa.array(["pair"] * peers**2 + ["term"] * len(best)),
            "item": pa.concat_arrays([
                sources.take(pa.array(np.tile(everyone, peers))),
                terms["term"].combine_chunks().take(pa.array(term[best])) if len(best) else pa.array([], pa.string()),
            ]),
            "value": np.concatenate([*rows, value]),
        })

    found = (
        kept.select("lang", block, "term", "sources", "counts").groupBy("lang", "block")
        .cogroup(groups.select("*", F.explode(blocks).alias("block")).groupBy("lang", "block"))
        .applyInArrow(audit, "lang string, source string, part string, item string, value long")
        .where("part = 'term' or source != item")
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between all sources of each language, and the words typical of each source."""
    return audit_divergence(read_table(spark, data_dir, "documents"))
