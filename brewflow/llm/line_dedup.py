"""Remove blocks of lines that a document shares with an earlier document, using pairwise alignment.

Lines are hashed, and documents with identical lines are deduplicated to one *original*. The result is equivalent to
aligning each document with every earlier one, but only candidate pairs that can affect it are generated. All documents
containing the same rare line are paired. A block with no rare line is covered by *runs*: minimal sequences of common
lines that reach the minimum block length. For each run, a document is aligned with the earlier documents containing it,
in order, until the run is removed or the candidates are exhausted.

The shorter document of a pair (``guest``, the probe side) is shuffled to the longer one (``host``, the build side), and
their hashes are aligned with patience diff. A host is indexed once for many guests, so the cost of a pair depends only
on the guest's line count. The text itself is shuffled once, to remove the aligned blocks.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from brewflow.llm.patience import IndexedSequence, find_common_blocks
from brewflow.llm.skew import (
    ROWS_PER_SALT,
    find_hot_keys,
    replicate_across_salts,
    salted_join,
    with_salt,
)
from brewflow.llm.spans import (
    DOCUMENT_KEYS,
    SPANS_TYPE,
    slices_outside_spans,
    select_text_variants,
    with_spans,
)
from brewflow.llm.steps import stored, with_udf_columns

# Whitespace trimmed from both ends of a line before comparison.
_WHITESPACE = " \t\r\x0b\x0c"

# Target number of guest lines per salt of a host. The host's own line count is used instead if it is larger.
_LINES_PER_SALT = 20_000

# Each pass multiplies the number of candidate documents considered per run by this factor.
_CANDIDATE_GROWTH_FACTOR = 32

# Rolling hash parameters for runs. A collision only adds a candidate pair to align.
_BASE, _MODULUS = 0x1F3D5B79A2C4E681, 2**61 - 1

_BLOCKS_SCHEMA = "blocks array<struct<doc_id: long, variant: long, partner_id: long, start: long, end: long>>"
_RUNS_SCHEMA = "runs array<struct<hash: long, length: int, starts: array<int>>>"


def remove_shared_blocks(
    docs: DataFrame,
    max_rare_doc_freq: int = 20,
    min_rare_chars: int = 20,
    min_block_chars: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, removed line ``spans``, ``partner_ids`` and ``kept_text`` per row.

    Lines are compared with surrounding whitespace trimmed. A block of at least ``min_block_chars`` is removed if it
    aligns with any document with a smaller ``doc_id``. ``partner_ids`` lists the earliest such document for each
    removed line.

    A line is *rare* if it has at least ``min_rare_chars`` characters and occurs in at most ``max_rare_doc_freq``
    originals. These two settings affect performance only, never the result. A passage found in a million documents
    costs one pair per document if it aligns with the first document containing it. If it aligns with none, every
    earlier document that contains it and has a distinct shape must be tried.

    Documents are aligned in full, before any removal, regardless of length. A null text has no lines and stays null; an
    empty text has one blank line. Rows with the same id are not aligned with each other, and each is evaluated on its
    own text; duplicate rows count as one document and get identical results. Rows with a null id are not compared and
    keep all their lines. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_text_variants(docs)
    outlines = _build_line_signatures(texts.dropna()).filter(
        F.col("chars") >= min_block_chars
    )
    original_aggs = F.min("name").alias("name"), F.first("lines").alias("lines")
    originals = stored(
        outlines.groupBy("content").agg(*original_aggs, F.count("*").alias("copies"))
    )

    doc_lines = _distinct_lines(originals).filter("chars > 0")
    doc_freqs = doc_lines.groupBy("hash").agg(F.count("*").alias("holders"))
    shared = salted_join(
        doc_lines,
        stored(doc_freqs.filter("holders > 1")),
        "hash",
        "holders",
        by=["name"],
    )
    is_rare = (F.col("holders") <= max_rare_doc_freq) & (
        F.col("chars") >= min_rare_chars
    )
    shared = stored(shared.select("name", "hash", is_rare.alias("is_rare")))

    blocks = _find_shared_blocks(
        _with_common_runs(originals, shared, min_block_chars),
        _find_rare_line_pairs(shared),
        min_block_chars,
    )

    texts_with_spans = with_spans(
        texts, _compute_removals(outlines, originals, blocks), *DOCUMENT_KEYS
    )
    deduped = with_udf_columns(
        texts_with_spans,
        _remove_line_spans,
        ["text", "spans"],
        "n_lines long, n_removed long, kept_text binary",
    )
    partner_ids = F.coalesce("partner_ids", F.array()).alias("partner_ids")
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "spans",
        partner_ids,
        F.col("kept_text").cast("string"),
    )


def _build_line_signatures(texts: DataFrame) -> DataFrame:
    """Return each document's ``lines`` as ``hash`` and ``chars``, keyed by ``name`` (id, variant and ``length``).

    ``content`` is a digest of all the lines, and the top-level ``chars`` is their total character count.
    """
    lines = F.transform(
        F.split(F.col("text").cast("string"), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITESPACE)),
    )
    signature = F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"), F.length(line).alias("chars")
        ),
    )
    signatures = stored(
        texts.select(*DOCUMENT_KEYS, signature.alias("lines")).distinct()
    )
    return signatures.select(
        F.struct(*DOCUMENT_KEYS, F.size("lines").alias("length")).alias("name"),
        "lines",
        F.unhex(F.md5(F.to_json("lines.hash"))).alias("content"),
        F.aggregate("lines.chars", F.lit(0), lambda total, chars: total + chars).alias(
            "chars"
        ),
    )


def _distinct_lines(outlines: DataFrame) -> DataFrame:
    """Return each document's distinct lines. Uses a sort because ``array_distinct`` is quadratic on structs."""
    unique_lines = F.filter(
        "lines", lambda line, pos: ~line.eqNullSafe(F.get("lines", pos - 1))
    )
    return outlines.withColumn("lines", F.sort_array("lines")).select(
        "name", F.inline(unique_lines)
    )


def _find_rare_line_pairs(shared: DataFrame) -> DataFrame:
    """Pair each document (``name``) with every ``earlier`` document that shares a rare line with it."""
    postings = (
        shared.filter("is_rare")
        .groupBy("hash")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
    )
    exploded = (
        postings.select("names").distinct().withColumn("name", F.explode("names"))
    )
    return exploded.select("name", F.explode("names").alias("earlier")).filter(
        "earlier.doc_id < name.doc_id"
    )


def _with_common_runs(
    originals: DataFrame, shared: DataFrame, min_block_chars: int
) -> DataFrame:
    """Keep documents whose shared lines could form a block, and add their ``shape`` and ``runs`` of common lines."""
    shared_by_doc = shared.groupBy("name").agg(
        F.collect_list(F.struct("hash", "is_rare")).alias("shared")
    )
    joined = originals.join(shared_by_doc.hint("merge"), "name", "left")
    inputs = ["lines.hash", "lines.chars", "shared"]
    schema = f"shape binary, {_RUNS_SCHEMA}"
    annotated = with_udf_columns(
        joined, partial(_compute_shape_and_runs, min_block_chars), inputs, schema
    )
    return stored(
        annotated.filter("shape IS NOT NULL").select("name", "lines", "shape", "runs")
    )


def _compute_shape_and_runs(
    min_block_chars: int, hashes: list[int], chars: list[int], shared: list[dict] | None
) -> tuple:
    """Return a document's shape digest and runs of common lines, or ``(None, [])`` if no block can align.

    Documents have the same shape if they differ only in lines that occur in no other document. Such documents align
    identically with any third document.
    """
    is_rare = {line: False for line, size in zip(hashes, chars) if not size}
    is_rare |= {line["hash"]: line["is_rare"] for line in shared or ()}
    shape, can_align = array("q"), False
    for is_shared, group in groupby(
        zip(hashes, chars), lambda line: line[0] in is_rare
    ):
        lines, sizes = zip(*group)
        shape.extend((len(lines), *lines) if is_shared else (0,))
        can_align |= is_shared and sum(sizes) >= min_block_chars
    if not can_align:
        return None, []

    runs = defaultdict(list)
    for is_common, group in groupby(
        enumerate(hashes), lambda line: is_rare.get(line[1]) is False
    ):
        if is_common:
            positions, lines = zip(*group)
            for run_hash, start, end in _iter_minimal_runs(
                lines, [chars[pos] for pos in positions], min_block_chars
            ):
                runs[run_hash, end - start].append(positions[start])
    return xxh3_128_digest(shape.tobytes()), [
        (*run_key, starts) for run_key, starts in runs.items()
    ]


def _iter_minimal_runs(
    hashes: Sequence[int], chars: Sequence[int], min_block_chars: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(hash, start, end)`` for the shortest run starting at each line and the shortest ending at each line.

    Every block is fully covered by the runs it contains.
    """
    count = len(hashes)
    offsets = list(accumulate(chars, initial=0))
    prefix_hashes = list(
        accumulate(
            hashes,
            lambda acc, line_hash: (acc * _BASE + line_hash) % _MODULUS,
            initial=0,
        )
    )
    spans = {
        (start, bisect_left(offsets, offsets[start] + min_block_chars, start + 1))
        for start in range(count)
    }
    spans |= {
        (bisect_right(offsets, offsets[end] - min_block_chars, 0, end) - 1, end)
        for end in range(1, count + 1)
    }
    for start, end in spans:
        if start >= 0 and end <= count:
            yield (
                prefix_hashes[end]
                - prefix_hashes[start] * pow(_BASE, end - start, _MODULUS)
            ) % _MODULUS, start, end


def _find_shared_blocks(
    outlines: DataFrame, rare_pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align the rare-line pairs, plus growing batches of candidates for each run until all runs are resolved."""
    runs = outlines.select("name", "shape", F.inline("runs"))
    postings = stored(
        runs.groupBy("hash", "shape").agg(F.min("name").alias("earlier")).drop("shape")
    )
    unresolved_runs, reach = runs.drop("shape"), 1
    pairs, pending = _next_candidate_pairs(unresolved_runs, postings, 0, reach)
    blocks = _align_pairs(outlines, pairs.unionByName(rare_pairs), min_block_chars)
    while not (unresolved_runs := _find_unresolved_runs(pending, blocks)).isEmpty():
        pairs, pending = _next_candidate_pairs(
            unresolved_runs, postings, reach, reach * _CANDIDATE_GROWTH_FACTOR
        )
        blocks = blocks.unionByName(
            _align_pairs(outlines.filter("size(runs) > 0"), pairs, min_block_chars)
        )
        reach *= _CANDIDATE_GROWTH_FACTOR
    return blocks


def _next_candidate_pairs(
    runs: DataFrame, postings: DataFrame, last_rank: int, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs ranked in ``(last_rank, reach]``, and the runs with a further candidate, ``next_id``."""
    run_counts = stored(runs.groupBy("hash").count())
    hot_posting_keys = find_hot_keys(
        postings.groupBy("hash").count(), "hash", "count", ROWS_PER_SALT
    )
    candidates = with_salt(postings, hot_posting_keys, "hash", by=["earlier"])
    candidates = candidates.join(
        replicate_across_salts(run_counts, hot_posting_keys, "hash"),
        ["hash", "lane"],
        "semi",
    )
    rank = (
        F.row_number().over(Window.partitionBy("hash").orderBy("earlier")).alias("rank")
    )
    ranked = stored(
        candidates.select("hash", "earlier", rank).filter(
            F.col("rank").between(last_rank + 1, reach + 1)
        )
    )

    hot_run_keys = find_hot_keys(
        run_counts, "hash", "count", max(1, ROWS_PER_SALT // reach)
    )
    joined = with_salt(runs, hot_run_keys, "hash", by=["name"]).join(
        replicate_across_salts(ranked, hot_run_keys, "hash"), ["hash", "lane"]
    )
    joined = joined.filter("earlier.doc_id < name.doc_id").withColumn(
        "next_id", F.col("earlier.doc_id")
    )
    return joined.filter(F.col("rank") <= reach).select(
        "name", "earlier"
    ), joined.filter(F.col("rank") > reach)


def _find_unresolved_runs(pending: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return runs with a line that is unmatched, or matched to a document later than the run's next candidate."""
    runs = F.collect_list(F.struct("hash", "length", "starts", "next_id")).alias(
        "pending"
    )
    pending_by_doc = pending.groupBy("name").agg(runs).select("*", "name.*")
    joined = pending_by_doc.join(
        _group_blocks_by_document(blocks).hint("merge"), list(DOCUMENT_KEYS), "left"
    )
    return stored(
        with_udf_columns(
            joined, _filter_unresolved_runs, ["pending", "blocks"], _RUNS_SCHEMA
        ).select("name", F.inline("runs"))
    )


def _filter_unresolved_runs(pending: list[dict], blocks: list[dict] | None) -> tuple:
    partners = _earliest_partners(blocks)

    def is_unresolved(run: dict) -> bool:
        positions = (
            pos
            for start in run["starts"]
            for pos in range(start, start + run["length"])
        )
        return any(
            pos not in partners or partners[pos] > run["next_id"] for pos in positions
        )

    return (
        [
            (run["hash"], run["length"], run["starts"])
            for run in pending
            if is_unresolved(run)
        ],
    )


def _align_pairs(
    outlines: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    host_groups = _with_guests(outlines, pairs.distinct())
    aligned = with_udf_columns(
        host_groups,
        partial(_align_documents, min_block_chars),
        ["own", "guests"],
        _BLOCKS_SCHEMA,
    )
    return stored(aligned.select(F.inline("blocks")))


def _with_guests(outlines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per host and salt, with the line signatures of the host (``own``) and of its ``guests``."""
    host = F.expr("if(name.length > earlier.length, name, earlier)").alias("host")
    guest = F.expr("if(name.length > earlier.length, earlier, name)").alias("guest")
    oriented_pairs = stored(pairs.select(host, guest))
    signatures = outlines.selectExpr(
        "name",
        "struct(name.doc_id, name.variant, lines.hash AS hash, lines.chars AS chars)",
    )

    guests = stored(
        oriented_pairs.groupBy("guest")
        .count()
        .join(signatures.toDF("guest", "outline").hint("merge"), "guest")
    )
    joined = salted_join(oriented_pairs, guests, "guest", "count", by=["host"])
    load = (
        F.sum("guest.length") / F.greatest("host.length", F.lit(_LINES_PER_SALT))
    ).alias("load")
    hot_keys = stored(
        find_hot_keys(
            oriented_pairs.groupBy("host").agg(load), "host", "load", per_lane=1
        )
    )
    salted_groups = with_salt(joined, hot_keys, "host", by=["guest"]).groupBy(
        "host", "lane"
    )
    hosts = replicate_across_salts(signatures.toDF("host", "own"), hot_keys, "host")
    return salted_groups.agg(F.collect_list("outline").alias("guests")).join(
        hosts.hint("merge"), ["host", "lane"]
    )


def _align_documents(min_block_chars: int, host: dict, guests: list[dict]) -> tuple:
    host = {**host, "hash": IndexedSequence(host["hash"])}
    blocks = []
    for guest in guests:
        earlier, later = sorted((host, guest), key=itemgetter("doc_id"))
        for _, start, length in find_common_blocks(earlier["hash"], later["hash"]):
            if sum(later["chars"][start : start + length]) >= min_block_chars:
                blocks.append(
                    (
                        later["doc_id"],
                        later["variant"],
                        earlier["doc_id"],
                        start,
                        start + length,
                    )
                )
    return (blocks,)


def _group_blocks_by_document(blocks: DataFrame) -> DataFrame:
    """Collect each document's distinct ``blocks``, keeping the smallest ``partner_id`` for each block."""
    earliest = blocks.groupBy(*DOCUMENT_KEYS, "start", "end").agg(
        F.min("partner_id").alias("partner_id")
    )
    return earliest.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("partner_id", "start", "end")).alias("blocks")
    )


def _earliest_partners(blocks: list[dict] | None) -> dict[int, int]:
    """Map each line position covered by a block to its smallest partner id."""
    latest_first = sorted(blocks or (), key=itemgetter("partner_id"), reverse=True)
    return {
        pos: block["partner_id"]
        for block in latest_first
        for pos in range(block["start"], block["end"])
    }


def _compute_removals(
    outlines: DataFrame, originals: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Compute ``spans`` and ``partner_ids`` for originals with shared blocks and for all duplicate documents."""
    affected = originals.select("name.*", "content", "copies").join(
        _group_blocks_by_document(blocks).hint("merge"), list(DOCUMENT_KEYS), "left"
    )
    affected = affected.filter("copies > 1 OR blocks IS NOT NULL")
    affected = stored(
        affected.select(
            "content", "copies", "blocks", F.col("doc_id").alias("original_id")
        )
    )
    members = salted_join(
        outlines.select("name.*", "content"),
        affected,
        "content",
        "copies",
        by=DOCUMENT_KEYS,
    )
    inputs = ["doc_id", "length", "original_id", "blocks"]
    schema = f"spans {SPANS_TYPE}, partner_ids array<long>"
    return stored(
        with_udf_columns(members, _compute_document_removal, inputs, schema).select(
            *DOCUMENT_KEYS, "spans", "partner_ids"
        )
    )


def _compute_document_removal(
    doc_id: int, length: int, original_id: int, blocks: list[dict] | None
) -> tuple:
    """Return the line spans to remove from a document, and its partner ids.

    A later duplicate inherits its original's removals, and its remaining lines are removed as matches of the original.
    """
    partners = _earliest_partners(blocks)
    if original_id < doc_id:
        partners = dict.fromkeys(range(length), original_id) | partners
    starts = sorted(pos for pos in partners if pos - 1 not in partners)
    ends = sorted(pos + 1 for pos in partners if pos + 1 not in partners)
    return list(zip(starts, ends)), sorted(set(partners.values()))


def _remove_line_spans(text: bytes | None, spans: list[dict]) -> tuple:
    if text is None:
        return 0, 0, None
    lines = text.split(b"\n")
    kept_lines = list(chain.from_iterable(slices_outside_spans(lines, spans)))
    return len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines)
