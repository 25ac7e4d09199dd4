"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina (2003). A token's *occurrence vector* holds its count in each page
of a host. Tokens generated by the same template fragment share a vector and form a *class*. A class
is *valid* if it is frequent, has several tokens in a consistent order, and is nested within one
slot of its enclosing class. The valid classes make up the template; the rest is slot content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.markup import END, KIND_BITS, START, TEXT, Page, make_page_parser
from tillflow.llm.rows import map_batches, split_batches, slice_by_weight
from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import lookup_join
from tillflow.session import checkpoint_to_parquet

_TOKEN_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class TemplateCriteria:
    """A class must occur in at least ``min_pages`` pages and ``min_share`` of its host's pages.

    ``min_share`` also caps a template's size at the token count of ``1 / min_share`` average pages.
    The content element must contain at least ``content_share`` of the prose in its host's slots.
    """

    min_pages: int = 3
    min_share: float = 0.2
    content_share: float = 0.75


def infer_templates(pages: DataFrame, criteria: TemplateCriteria) -> DataFrame:
    """Return one row for each ``host`` whose ``html`` pages share a template.

    ``classes`` maps each template token to its class. ``content`` is the start token of the
    innermost template element containing most of the slot prose, or null. Pages are deduplicated
    by their prose so that a copied article is not mistaken for a template.
    """
    outlines = checkpoint_to_parquet(_extract_outlines(pages.dropna(subset="host")))
    classes = checkpoint_to_parquet(_equivalence_classes(outlines, criteria))
    valid_classes = (
        _map_outlines(
            outlines, classes, nest_classes, "class bigint, order bigint, nests boolean"
        )
        .groupBy("host", "class")
        .agg((F.every("nests") & (F.min("order") == F.max("order"))).alias("valid"))
        .where("valid")
    )
    template = checkpoint_to_parquet(
        classes.join(valid_classes, ["host", "class"], "left_semi")
    )

    slot_sizes = _map_outlines(
        outlines, template, weigh_slots, "element bigint, depth int, prose bigint"
    )
    elements = checkpoint_to_parquet(
        slot_sizes.groupBy("host", "element", "depth").agg(
            F.sum("prose").alias("prose")
        )
    )
    totals = elements.where(F.col("depth") == 0).select(
        "host", F.col("prose").alias("total")
    )
    content_elements = (
        elements.where((F.col("depth") > 0) & (F.col("prose") > 0))
        .join(totals, "host")
        .where(F.col("prose") >= F.col("total") * criteria.content_share)
        .groupBy("host")
        .agg(F.max(F.struct("depth", "element"))["element"].alias("content"))
    )
    return checkpoint_to_parquet(
        _group_classes_by_host(template).join(content_elements, "host", "left")
    )


def nest_classes(
    tokens: list[int], prose: list[int], classes: dict[int, int]
) -> Iterator[tuple[int, int, bool]]:
    """For each class in a page, yield its id, its token order hash and whether it nests properly.

    Every occurrence of a class must contain all its tokens in that order. If two classes
    interleave, the one with the higher id (the rarer or smaller one) is marked invalid.
    """
    sequences = defaultdict(list)
    for token in tokens:
        if token in classes:
            sequences[classes[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    invalid = {
        class_id
        for class_id, order in orders.items()
        if sequences[class_id] != order * (len(sequences[class_id]) // len(order))
    }

    open_classes: list[int] = []
    for token in tokens:
        class_id = classes.get(token)
        if class_id is None or class_id in invalid:
            continue
        if token == orders[class_id][0]:
            open_classes.append(class_id)
        while class_id not in invalid and open_classes[-1] != class_id:
            rarer_id = max(class_id, open_classes[-1])
            invalid.add(rarer_id)
            open_classes.remove(rarer_id)
        if class_id not in invalid and token == orders[class_id][-1]:
            open_classes.pop()
    return (
        (class_id, hash(tuple(order)), class_id not in invalid)
        for class_id, order in orders.items()
    )


def weigh_slots(
    tokens: list[int], prose: list[int], classes: dict[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start token, depth, slot prose length) for template elements occurring once in a page.

    The page itself is element 0, at depth 0.
    """
    prefix_sums = list(
        accumulate(0 if t in classes else chars for t, chars in zip(tokens, prose))
    )
    occurrences, start_stack = Counter(tokens), []
    for index, token in enumerate(tokens):
        if token & KIND_BITS == START:
            start_stack.append(index)
        elif token & KIND_BITS == END:
            start = start_stack.pop()
            if token in classes and occurrences[token] == 1:
                yield tokens[start], len(start_stack) + 1, prefix_sums[
                    index
                ] - prefix_sums[start]
    yield 0, 0, prefix_sums[-1] if prefix_sums else 0


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Parse each distinct ``page`` of a host into ``tokens`` and per-token ``prose`` lengths."""

    def build_outline(page: Page) -> tuple[int, list[int], list[int]]:
        prose = [0] * len(page.tokens)
        for block in page.blocks:
            prose[block.place] = block.prose_chars
        # Python's hash of a tuple of integers is deterministic across processes.
        page_hash = hash(
            tuple(token for token, chars in zip(page.tokens, prose) if chars)
        )
        return page_hash, page.tokens, prose

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parse_page = make_page_parser()
        for batch in split_batches(batches, "html"):
            rows = [
                build_outline(parse_page(html)) for html in batch["html"].to_pylist()
            ]
            yield [batch["host"], *map(list, zip(*rows))]

    added_schema = "page bigint, tokens array<bigint>, prose array<int>"
    parsed = map_batches(
        pages.select("host", "html"), parse_batches, ["host"], added_schema
    )
    return get_top_n_per_key(parsed, ["host", "page"], [F.xxhash64("tokens")], 1).drop(
        "place"
    )


def _equivalence_classes(outlines: DataFrame, criteria: TemplateCriteria) -> DataFrame:
    """Return the ``members`` of each frequent ``class``, ranked by page count, then token count.

    Occurrence vectors are never materialized. Each is represented by an XOR of per-page hashes,
    which lets every task partially aggregate its share of a large host.
    """
    vectors = (
        outlines.select("host", "page", F.explode("tokens").alias("token"))
        .groupBy("host", "page", "token")
        .count()
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
        )
        .where(F.col("support") >= criteria.min_pages)
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    classes = (
        lookup_join(vectors, page_counts, ["host"], ["token"])
        .where(F.col("support") >= F.col("pages") * criteria.min_share)
        .groupBy("host", "support", "vector")
        .agg(F.collect_list("token").alias("members"))
        # Drop text-only classes: they are passages shared between articles, not template markup.
        .where(F.exists("members", lambda token: token.bitwiseAND(KIND_BITS) != TEXT))
    )
    window = Window.partitionBy("host").orderBy(
        -F.col("support"), -F.size("members"), "vector"
    )
    class_id = F.row_number().over(window)
    return classes.select("host", class_id.cast("long").alias("class"), "members")


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    entries = F.collect_list(F.struct("token", "class"))
    members = classes.select("host", "class", F.explode("members").alias("token"))
    return members.groupBy("host").agg(F.map_from_entries(entries).alias("classes"))


def get_class_maps(batch: pa.RecordBatch) -> list[dict[int, int]]:
    """Return each row's ``classes`` as a dict, shared between rows with the same ``host``."""
    hosts = batch["host"].to_pylist()
    row_indices = {host: i for i, host in enumerate(hosts)}
    class_maps = {
        host: dict(batch["classes"][i].as_py() or ()) for host, i in row_indices.items()
    }
    return [class_maps[host] for host in hosts]


def _map_outlines(
    outlines: DataFrame,
    classes: DataFrame,
    func: Callable[..., Iterable[tuple]],
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to each outline and its host's classes, and return the rows it yields."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for bounds in slice_by_weight(
                batch["tokens"].value_lengths().to_numpy(), _TOKEN_BATCH_SIZE
            ):
                chunk = batch[bounds]
                columns = [
                    chunk[name].to_numpy(False) for name in ("host", "tokens", "prose")
                ]
                rows = [
                    (host, *row)
                    for host, tokens, prose, class_map in zip(
                        *columns, get_class_maps(chunk)
                    )
                    for row in func(tokens.tolist(), prose.tolist(), class_map)
                ]
                if rows:
                    yield map(list, zip(*rows))

    with_classes = lookup_join(
        outlines, _group_classes_by_host(classes), ["host"], ["page"]
    )
    return map_batches(with_classes, process_batches, ["host"], added_schema)
