"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long token runs shared by
distinct pages. Article text also repeats, in quotations and reprints, so repetition alone is not enough.
A block is boilerplate if shared runs cover it and either

- they appear on most of the host's pages, regardless of the block's position, or
- they also cover most of the host's blocks in the same slot (position in the page template).

The slot containing the host's articles is exempt from the second rule. Remaining blocks are kept unless
their markup excludes them. The markup check handles content that never repeats, such as reader comments and
everything on a single-page host.

Hosts too large for one task are split into shards. Run and slot statistics are aggregated across all shards
before any block is classified, so the rules apply to the whole host regardless of its size.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.arrays import (
    bounded_slices,
    counts_to_offsets,
    counts_to_group_ids,
    release_memory,
    mix_hashes,
)
from loanbook.llm.frames import join_with_defaults, coerce_text
from loanbook.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Block,
    BlockParser,
    Element,
)
from loanbook.llm.shared_runs import (
    OCCUPIED_CELLS_SCHEMA,
    RUN_COUNTS_SCHEMA,
    HashCells,
    ShardRuns,
    plan_hash_cells,
    aggregate_run_counts,
    find_shared_cells,
)
from loanbook.llm.suffix_array import sharing_pages
from loanbook.operators.joins import broadcast_if_small, lookup
from loanbook.operators.partitioning import get_shuffle_partitions
from loanbook.sources.scratch import materialize, materialize_bucketed

SHARD_BYTES = 4 << 20

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Bytes added to each page's HTML size when sizing shards, which also bounds the rows per shard.
_PAGE_OVERHEAD = 256
_SUM_COLUMNS = ("blocks", "repeated", "words", "wide_words", "weight")
_RULE_COLUMNS = ("in_articles", "are_copies", "in_template")
_PAGE_TYPE = pa.struct(
    [("number", pa.int64()), ("host", pa.string()), ("digest", pa.string())]
)
_SLOT_STATS_TYPE = pa.struct(
    {"host": pa.string()}
    | dict.fromkeys(["slot", "zone", "number", "place", *_SUM_COLUMNS], pa.int64())
)
_FLAGGED_SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("marks", pa.binary()),
        ("tallies", pa.list_(_SLOT_STATS_TYPE)),
    ]
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    :param run_tokens: minimum length of a shared run, in tokens (words and block starts)
    :param covered: minimum fraction of a block's tokens that shared runs must cover
    :param slot_share: minimum fraction of a slot's blocks that must be covered for it to be part of the template
    :param host_share: minimum fraction of a host's distinct pages sharing a run for it to be host-wide
    :param host_pages: minimum page count for a host-wide run, which is boilerplate even inside an article
    """

    run_tokens: int = 6
    covered: float = 0.8
    slot_share: float = 0.5
    host_share: float = 0.6
    host_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``template_chars`` removed as repeated boilerplate.

    Blocks are joined with newlines in page order. Every page is compared with all pages of its host.
    ``shard_bytes`` is roughly how much HTML a task processes at once, and doesn't affect the result.

    Null or empty HTML yields empty text, and malformed or very long HTML is parsed in full. Pages whose
    URL is null or has no host are grouped as one host. Pages with identical blocks are counted once, so
    duplicate pages and rows all keep their text. Ids may be null or duplicated, other columns are ignored,
    and empty input yields no rows.
    """
    host = F.lower(F.regexp_extract(coerce_text("url"), _HOST, 1))
    input_df = pages.select(
        "page_id", "url", coerce_text("html").alias("html"), host.alias("host")
    )
    shard_count = F.ceil(
        F.sum(F.octet_length("html") + _PAGE_OVERHEAD) / shard_bytes
    ).alias("shards")
    large_hosts_df = materialize(
        input_df.groupBy("host").agg(shard_count).where("shards > 1")
    )
    sized_df = lookup(input_df, broadcast_if_small(large_hosts_df), "host", "left")
    small_host_pages_df, large_host_pages_df = (
        sized_df.where(f"shards IS {null_check}").drop("shards")
        for null_check in ("NULL", "NOT NULL")
    )

    def extract_from_host(host_pages: pa.Table) -> pa.Table:
        distinct_pages, page_indices = _deduplicate_pages(host_pages)
        page_blocks = [page for _, page in distinct_pages]
        text_cols = _build_text_columns(
            page_blocks, _flag_template_blocks(page_blocks, config), page_indices
        )
        return pa.table(
            {name: host_pages[name] for name in ("page_id", "url")} | text_cols
        )

    def extract_from_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_extract_shard_text, _iter_shards(batches))

    dtypes = dict(input_df.dtypes)
    schema = f"page_id {dtypes['page_id']}, url {dtypes['url']}, text string, template_chars long"
    texts_df = small_host_pages_df.groupBy("host").applyInArrow(
        extract_from_host, schema
    )
    if not (n_shards := large_hosts_df.agg(F.sum("shards")).first()[0]):
        return texts_df
    annotated_df = _annotate_shards(
        _parse_into_shards(large_host_pages_df, shard_bytes),
        config,
        plan_hash_cells(n_shards, shard_bytes),
    )
    return texts_df.unionByName(annotated_df.mapInArrow(extract_from_shards, schema))


class _TokenizedBlocks:
    """Concatenated blocks from a set of pages. Each block is tokenized as its slot followed by its words."""

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = [block for page in pages for block in page]
        block_counts = np.array(list(map(len, pages)))
        self.page = counts_to_group_ids(block_counts)
        self.place = np.arange(len(blocks)) - counts_to_offsets(block_counts)[self.page]
        self.zone = np.array([block.holder.zone for block in blocks], np.int64)
        self.slot = np.array([block.holder.path[-1] for block in blocks], np.int64)
        words = pc.ascii_split_whitespace(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        self.words = words.flatten().dictionary_encode()
        self.n_words = pc.list_value_length(words).to_numpy().astype(np.int64)

    def stream(
        self, word_tokens: np.ndarray, slot_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and their page indices. Slot tokens let consecutive short menu items form one long run."""
        return np.insert(
            word_tokens, counts_to_offsets(self.n_words)[:-1], slot_tokens
        ), np.repeat(self.page, self.n_words + 1)

    def covered(
        self, page_frequency: np.ndarray, n_pages: np.ndarray, config: BoilerplateConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of repeated and host-wide blocks. ``n_pages`` holds the page count of each page's host."""
        n_tokens = self.n_words + 1

        def is_covered(min_pages: np.ndarray | int) -> np.ndarray:
            n_covered = np.add.reduceat(
                page_frequency >= min_pages,
                counts_to_offsets(n_tokens)[:-1],
                dtype=np.int64,
            )
            return n_covered >= config.covered * n_tokens

        host_wide_threshold = np.maximum(config.host_pages, config.host_share * n_pages)
        return is_covered(2), is_covered(
            np.repeat(host_wide_threshold[self.page], n_tokens)
        )

    def weight(self, repeated: np.ndarray) -> np.ndarray:
        """Return block weights for choosing the article slot: word counts, with non-repeated blocks upweighted."""
        return self.n_words * np.where(repeated, 1, 10)


def _deduplicate_pages(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[list[tuple[str, tuple[Block, ...]]], list[int]]:
    """Return the distinct pages as (host, blocks) pairs, and each input row's index into that list."""
    parser, index_by_page = BlockParser(), {}
    parsed_pages = (
        (host.as_py(), tuple(parser.blocks(html.as_py())))
        for host, html in zip(rows["host"], rows["html"])
    )
    page_indices = [
        index_by_page.setdefault(page, len(index_by_page)) for page in parsed_pages
    ]
    return list(index_by_page), page_indices


def _build_text_columns(
    pages: Sequence[Sequence[Block]], template_mask: np.ndarray, page_indices: list[int]
) -> dict[str, pa.Array]:
    flags = iter(template_mask.tolist())
    texts, template_chars = [], []
    for blocks in pages:
        flagged_blocks = list(zip(blocks, flags))
        texts.append(
            _select_main_text(
                [block for block, is_template in flagged_blocks if not is_template]
            )
        )
        template_chars.append(
            sum(len(block.text) for block, is_template in flagged_blocks if is_template)
        )
    text_cols = {
        "text": pa.array(texts, pa.string()),
        "template_chars": pa.array(template_chars, pa.int64()),
    }
    return {name: values.take(page_indices) for name, values in text_cols.items()}


def _flag_template_blocks(
    pages: list[tuple[Block, ...]], config: BoilerplateConfig
) -> np.ndarray:
    """Return a mask of repeated boilerplate over the concatenated blocks of all of a host's distinct pages."""
    if not any(pages):
        return np.zeros(0, bool)
    tokenized = _TokenizedBlocks(pages)
    slot = np.unique(tokenized.slot, return_inverse=True)[1]
    page_frequency = sharing_pages(
        *tokenized.stream(tokenized.words.indices.to_numpy(), -1 - slot),
        config.run_tokens,
    )
    repeated, host_wide = tokenized.covered(
        page_frequency, np.full(len(pages), len(pages)), config
    )
    in_best_zone = tokenized.zone == tokenized.zone.max()
    weight = (
        in_best_zone
        * np.bincount(slot, in_best_zone * tokenized.weight(repeated))[slot]
    )
    # The article slot has the highest weight. Break ties by earliest position in a page.
    in_articles = (slot == slot[np.lexsort((slot, tokenized.place, -weight))[0]]) | (
        tokenized.zone == ARTICLE
    )
    # If the article text itself is mostly host-wide, the pages are near duplicates.
    are_copies = (
        np.average(host_wide, weights=in_articles * tokenized.n_words)
        >= config.slot_share
    )
    in_template = (
        np.bincount(slot, repeated) >= config.slot_share * np.bincount(slot)
    )[slot]
    return _is_template(repeated, host_wide, in_articles, are_copies, in_template)


def _is_template(
    repeated: np.ndarray,
    host_wide: np.ndarray,
    in_articles: np.ndarray,
    are_copies: np.ndarray,
    in_template: np.ndarray,
) -> np.ndarray:
    return np.where(
        in_articles, host_wide & ~are_copies, host_wide | repeated & in_template
    )


def _parse_into_shards(pages_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse pages into one row per shard. Parsing runs on the input partitions, so a shard may span several hosts."""

    def build_shard(pages: pa.RecordBatch) -> pa.RecordBatch:
        distinct_pages, page_indices = _deduplicate_pages(pages)
        json_lines = [json.dumps(page).encode() for page in distinct_pages]
        metadata = [
            (i, host, sha256(json_lines[i]).hexdigest()[:32])
            for i, (host, _) in enumerate(distinct_pages)
        ]
        id_cols = {
            name: pa.ListArray.from_arrays([0, len(pages)], pages[name])
            for name in ("page_id", "url")
        }
        page_cols = {
            "numbers": [page_indices],
            "pages": pa.array([metadata], pa.list_(_PAGE_TYPE)),
        }
        return pa.record_batch(
            id_cols | page_cols | {"blocks": [zlib.compress(b"\n".join(json_lines), 4)]}
        )

    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["html"]).to_numpy() + _PAGE_OVERHEAD, shard_bytes
            ):
                yield build_shard(batch[row_slice])
            release_memory()

    dtypes = dict(pages_df.dtypes)
    schema = (
        f"page_id array<{dtypes['page_id']}>, url array<{dtypes['url']}>, numbers array<long>, "
        "pages array<struct<number: long, host: string, digest: string>>, blocks binary"
    )
    shards_df = pages_df.mapInArrow(split_into_shards, schema).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    return materialize_bucketed(
        shards_df, "shard", get_shuffle_partitions(pages_df.sparkSession)
    )


def _annotate_shards(
    shards_df: DataFrame, config: BoilerplateConfig, cells: HashCells
) -> DataFrame:
    """Add block flags (``marks``) and slot ``rules`` to each shard, both computed from host-level statistics."""

    def load_runs(shard: dict[str, pa.Scalar]) -> ShardRuns:
        hosts, pages = _deserialize_pages(shard)
        return _build_shard_runs(_TokenizedBlocks(pages), hosts, config)

    def find_occupied_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield load_runs(shard).filled(shard["shard"].as_py(), cells)

    def count_runs(shard_table: pa.Table, shared_cells: pa.Table) -> pa.Table:
        (shard,) = _iter_shards(shard_table.to_batches())
        return load_runs(shard).counts(
            shard["shard"].as_py(),
            _field_to_numpy(shard["census"], "is_counted"),
            cells,
            shared_cells,
        )

    def flag_blocks(shard_table: pa.Table, run_totals: pa.Table) -> pa.Table:
        (shard,) = _iter_shards(shard_table.to_batches())
        return pa.Table.from_pylist(
            [_flag_shard_blocks(shard, run_totals, config)], _FLAGGED_SHARD_SCHEMA
        )

    join_key = F.col("shard")
    null_default = F.lit(None)
    with_counts_df = join_with_defaults(
        shards_df.select("shard", "blocks"),
        join_key,
        _compute_host_page_counts(shards_df),
        census=null_default,
    )
    shared_cells_df = find_shared_cells(
        shards_df.select("shard", "blocks").mapInArrow(
            find_occupied_cells, OCCUPIED_CELLS_SCHEMA
        )
    )
    run_totals_df = aggregate_run_counts(
        with_counts_df.groupBy("shard")
        .cogroup(shared_cells_df.groupBy("shard"))
        .applyInArrow(count_runs, RUN_COUNTS_SCHEMA)
    )
    cogrouped = with_counts_df.groupBy("shard").cogroup(run_totals_df.groupBy("shard"))
    flagged_df = materialize(
        cogrouped.applyInArrow(flag_blocks, from_arrow_schema(_FLAGGED_SHARD_SCHEMA))
    )
    rules_df = _compute_slot_rules(
        flagged_df.select("shard", F.inline("tallies")), config
    )
    annotations_df = flagged_df.select("shard", "marks").join(rules_df, "shard", "left")
    return join_with_defaults(
        shards_df.drop("pages"),
        join_key,
        annotations_df,
        marks=null_default,
        rules=F.array(),
    )


def _compute_host_page_counts(shards_df: DataFrame) -> DataFrame:
    """For each page in a shard, return its host's distinct page count and whether it is the canonical copy."""
    shard_pages_df = shards_df.select("shard", F.inline("pages"))
    distinct_df = shard_pages_df.groupBy("digest", "host").agg(
        F.min("shard").alias("first")
    )
    host_counts_df = distinct_df.groupBy("host").agg(F.count("*").alias("n_pages"))
    pages_df = lookup(
        lookup(shard_pages_df, distinct_df.drop("host"), "digest"),
        host_counts_df,
        "host",
    )
    flagged_df = pages_df.withColumn("is_counted", F.col("shard") == F.col("first"))
    return _collect_per_shard(flagged_df, "census", "is_counted", "n_pages")


def _flag_shard_blocks(
    shard: dict[str, pa.Scalar], run_totals: pa.Table, config: BoilerplateConfig
) -> dict:
    """Return statistics per host, slot and zone, plus each block's group index and repeated and host-wide flags."""
    hosts, pages = _deserialize_pages(shard)
    tokenized = _TokenizedBlocks(pages)
    page_frequency = _build_shard_runs(tokenized, hosts, config).sharing_pages(
        _field_to_numpy(shard["census"], "is_counted"), run_totals
    )
    repeated, host_wide = tokenized.covered(
        page_frequency, _field_to_numpy(shard["census"], "n_pages"), config
    )
    host_names, host_ids = np.unique(hosts, return_inverse=True)
    keys = {
        "host": host_ids[tokenized.page],
        "slot": tokenized.slot,
        "zone": tokenized.zone,
    }
    values = (
        1,
        repeated.astype(np.int64),
        tokenized.n_words,
        tokenized.n_words * host_wide,
        tokenized.weight(repeated),
    )
    groups = pd.DataFrame(
        keys | dict(zip(_SUM_COLUMNS, values), place=tokenized.place)
    ).groupby(list(keys), as_index=False)
    aggregates = groups.agg(
        dict.fromkeys(_SUM_COLUMNS, "sum") | {"place": "min"}
    ).to_dict("records")
    slot_stats = [
        row | {"number": i, "host": host_names[row["host"]]}
        for i, row in enumerate(aggregates)
    ]
    block_flags = np.array([groups.ngroup(), repeated, host_wide], np.int32)
    return {
        "shard": shard["shard"].as_py(),
        "marks": zlib.compress(block_flags.tobytes()),
        "tallies": slot_stats,
    }


def _compute_slot_rules(
    slot_stats_df: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Compute the slot rules of :func:`_flag_template_blocks` for each shard, from statistics aggregated by host."""
    sum_cols = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    zones_df = materialize(
        slot_stats_df.groupBy("host", "slot", "zone").agg(
            F.min("place").alias("place"), *sum_cols
        )
    )
    sort_key = F.struct(-F.col("zone"), -F.col("weight"), "place", "slot")
    article_slots_df = zones_df.groupBy("host").agg(
        F.min_by("slot", sort_key).alias("article_slot")
    )
    in_articles = (F.col("slot") == F.col("article_slot")) | (F.col("zone") == ARTICLE)
    are_copies = (F.sum("wide_words") / F.sum("words") >= config.slot_share).alias(
        "are_copies"
    )
    hosts_df = (
        lookup(zones_df, article_slots_df, "host")
        .where(in_articles)
        .groupBy("host", "article_slot")
        .agg(are_copies)
    )
    in_template = (F.sum("repeated") >= config.slot_share * F.sum("blocks")).alias(
        "in_template"
    )
    slots_df = zones_df.groupBy("host", "slot").agg(in_template)
    rules_df = lookup(
        lookup(slot_stats_df, hosts_df, "host"), slots_df, ["host", "slot"]
    ).withColumn("in_articles", in_articles)
    return _collect_per_shard(rules_df, "rules", *_RULE_COLUMNS)


def _extract_shard_text(shard: dict[str, pa.Scalar]) -> pa.RecordBatch:
    group_ids, repeated, host_wide = np.frombuffer(
        zlib.decompress(shard["marks"].as_py()), np.int32
    ).reshape(3, -1)
    template_mask = _is_template(
        repeated > 0,
        host_wide > 0,
        *(_field_to_numpy(shard["rules"], name)[group_ids] for name in _RULE_COLUMNS),
    )
    text_cols = _build_text_columns(
        _deserialize_pages(shard)[1], template_mask, shard["numbers"].as_py()
    )
    return pa.record_batch(
        {name: shard[name].values for name in ("page_id", "url")} | text_cols
    )


def _collect_per_shard(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    return df.groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("number", *fields))).alias(output_col)
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.schema.names}
        release_memory()


def _field_to_numpy(structs: pa.ListScalar, field_name: str) -> np.ndarray:
    return structs.values.field(field_name).to_numpy(zero_copy_only=False)


def _deserialize_pages(
    shard: dict[str, pa.Scalar],
) -> tuple[np.ndarray, list[list[Block]]]:
    def deserialize_block(text: str, element_fields: list, link_chars: int) -> Block:
        name, zone, path, parent_path, is_sealed = element_fields
        return Block(
            text,
            Element(name, zone, tuple(path), tuple(parent_path), is_sealed),
            link_chars,
        )

    hosts, pages = zip(
        *map(json.loads, zlib.decompress(shard["blocks"].as_py()).split(b"\n"))
    )
    return np.array(hosts, object), [
        [deserialize_block(*fields) for fields in page] for page in pages
    ]


def _build_shard_runs(
    tokenized: _TokenizedBlocks, hosts: np.ndarray, config: BoilerplateConfig
) -> ShardRuns:
    word_hashes = pd.util.hash_array(
        tokenized.words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    tokens, page_indices = tokenized.stream(
        word_hashes[tokenized.words.indices.to_numpy()],
        mix_hashes(tokenized.slot.astype(np.uint64)),
    )
    return ShardRuns(
        tokens,
        page_indices,
        pd.util.hash_array(hosts, categorize=False),
        config.run_tokens,
    )


def _select_main_text(blocks: list[Block]) -> str:
    """Given a page's non-template blocks, return the text of the zone most likely to be the article."""
    prose = [
        block
        for block in blocks
        if block.holder.zone == ARTICLE or 2 * block.link_chars <= len(block.text)
    ]
    best_zone = max((block.holder.zone for block in prose), default=FURNITURE)
    main_blocks = [
        block for block in prose if block.holder.zone == best_zone != FURNITURE
    ]
    return "\n".join(
        block.text
        for block in (
            _select_main_branch(main_blocks) if best_zone == UNMARKED else main_blocks
        )
    )


def _select_main_branch(blocks: list[Block]) -> list[Block]:
    """Select the title and the slot whose children hold the most text, for pages without article markup.

    Blocks within that slot or directly in one of its ancestors are included. Blocks in sibling branches are not.
    """
    chars_by_path = Counter()
    for block in blocks:
        chars_by_path[block.holder.parent_path] += len(block.text)
    main_path = max(chars_by_path, key=chars_by_path.get)
    return [
        block
        for block in blocks
        if all(map(eq, block.holder.path, main_path)) or block.holder.name == "h1"
    ]
