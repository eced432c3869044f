"""Text scoring with a context-mixing language model and an add-one smoothed unigram baseline.

A text is represented as the bytes of its tokens: each word, ASCII-lowercased and followed by a
space, then a line feed as the end token. A token's first byte is predicted from the five preceding
bytes, its boundary ("seam" in column names), and the rest from the token's prefix. The corpus thus
reduces to counts of distinct snippets (words and boundaries), so all training text contributes
without processing every occurrence of a snippet.

Spark aggregates context counts into a table that grows with the corpus, as does the baseline's
vocabulary. The most frequent entries of both are sent to the tasks as a cache, and the rest are
joined. Mixers are trained online in parallel, each on a shuffled shard of the snippets, and then
averaged. Scoring does not update the model, so each text's score is independent of the others.

Edge cases: a null or blank text has only the end token. Texts and words are never truncated.
Duplicate rows each count in training, and every row gets a result, regardless of its id. Without
training text, every bit costs one bit and the baseline is 0. Empty input gives an empty result.
Other columns are ignored, regardless of their names.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm import arrays
from starsift.llm.context_mixing import (
    ContextCounts,
    Mixer,
    PrecomputedPredictions,
    distinct_keys,
    iter_byte_events,
)
from starsift.llm.frames import (
    CountedFrame,
    materialize_and_count,
    text_bytes,
    text_task_count,
)
from starsift.sources.scratch import Staged, materialize, stage

_END_MARKER = b"\n"
_BOUNDARY_BYTES = 5
_SHARD_BYTES = 2 << 20
_COUNT_BATCH_BYTES = 512 << 10
_PAIRS_PER_BUCKET = 500_000
_MAX_COMMON_WORD_LENGTH = 64
_SUM_COLUMNS = ("bits", "known", "logs")

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """A trained context mixer and its vocabulary, a table of `snippet` and `count`.

    `contexts` holds the `key` and `count` of every (context, byte) pair, and `predictors` caches
    the most frequent contexts.
    """

    contexts: CountedFrame
    predictors: ContextCounts
    parameters: np.ndarray
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, max_cache_entries: int = 400_000
) -> LanguageModel:
    """Train a language model on all texts.

    `max_cache_entries` limits the (context, byte) pairs sent to the tasks, and does not affect
    the result.
    """
    snippets, totals = _distinct_snippets(docs)
    pair_counts = (
        snippets.repartitionByRange(
            text_task_count(docs, totals["bytes"], 4 * _SHARD_BYTES), "snippet"
        )
        .sortWithinPartitions("snippet")
        .mapInArrow(_count_contexts, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    contexts = materialize_and_count(pair_counts, "contexts")
    cache = _cached_contexts(contexts.rows, max_cache_entries)
    return LanguageModel(
        contexts,
        cache,
        _train_mixer(snippets, totals, contexts, cache),
        snippets.where("NOT at_seam").drop("at_seam"),
        totals["tokens"],
        totals["distinct_tokens"],
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, common_words: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `bits_per_byte` per row.

    Both scores are log10 probabilities of the text's tokens. `common_words` limits the words sent
    to the tasks, and separately the boundaries, and does not affect the result.
    """
    snippet_scores = _score_snippets(docs, model)
    short_snippets = snippet_scores.where(length("snippet") <= _MAX_COMMON_WORD_LENGTH)
    words, boundaries = (
        _most_frequent(short_snippets.where(condition), common_words)
        .select("snippet", *_SUM_COLUMNS)
        .toArrow()
        for condition in ("NOT at_seam", "at_seam")
    )
    scored = docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(
        partial(_score_batches, words, boundaries),
        "doc_id long, n_tokens long, bytes long, bits double, "
        "known long, logs double, rare_words array<binary>, rare_seams array<binary>",
    )
    scored = materialize(
        scored.withColumn("row_no", monotonically_increasing_id()), "scored-texts"
    )
    rare_words, rare_boundaries = (
        scored.select(
            "row_no", lit(is_boundary).alias("at_seam"), explode(name).alias("snippet")
        )
        for is_boundary, name in ((False, "rare_words"), (True, "rare_seams"))
    )
    rare_totals = (
        rare_words.union(rare_boundaries)
        .join(snippet_scores, ["at_seam", "snippet"])
        .groupBy("row_no")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    bits, num_known, log_counts = (
        col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_totals, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        num_known.alias("n_known"),
        (log_counts - col("n_tokens") * log_denominator).alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / col("bytes")).alias("bits_per_byte"),
    )


def _distinct_snippets(docs: DataFrame) -> Staged:
    snippets = (
        docs.select(text_bytes().alias("text"))
        .mapInArrow(_count_snippets, "at_seam boolean, snippet binary, count long")
        .groupBy("at_seam", "snippet")
        .agg(F.sum("count").alias("count"))
    )
    return stage(
        snippets,
        "snippets",
        rows=count("*"),
        bytes=coalesce(F.sum(length("snippet")), lit(0)),
        tokens=coalesce(F.sum(when(~col("at_seam"), col("count"))), lit(0)),
        distinct_tokens=count_if(~col("at_seam")),
    )


def _most_frequent(
    rows: DataFrame, limit: int, weight: Column | None = None
) -> DataFrame:
    """Filter by a minimum `count` so the total `weight` (default 1 per row) is at most `limit`."""
    level = floor(8 * log2("count")).alias("level")
    size = count("*") if weight is None else F.sum(weight)
    histogram = rows.groupBy(level).agg(F.max("count"), size).collect()
    cumulative_size, cutoff = 0, 1
    for _, max_count, bin_size in sorted(histogram, reverse=True):
        cumulative_size += bin_size
        if cumulative_size > limit:
            cutoff = max_count + 1
            break
    return rows.where(col("count") >= cutoff)


def _cached_contexts(pair_counts: DataFrame, limit: int) -> ContextCounts:
    """Cache up to `limit` (context, byte) pairs, including all or none of each context's pairs."""
    pair_counts = pair_counts.withColumn("context", shiftright("key", 8))
    candidate_contexts = CountedFrame(
        _most_frequent(pair_counts, limit).select("context"), limit
    )
    pairs_by_context = (
        pair_counts.join(candidate_contexts.lookup, "context", "left_semi")
        .groupBy("context")
        .agg(
            F.sum("count").alias("count"),
            collect_list(struct("key", "count")).alias("pairs"),
        )
    )
    common_contexts = _most_frequent(
        materialize(pairs_by_context, "common-contexts"), limit, F.size("pairs")
    )
    return _context_counts(common_contexts.select(inline("pairs")).toArrow())


def _context_counts(pair_counts: pa.Table) -> ContextCounts:
    return ContextCounts.build(
        pair_counts["key"].to_numpy().view(np.uint64), pair_counts["count"].to_numpy()
    )


def _map_shards(
    sharded: DataFrame,
    num_shards: int,
    contexts: CountedFrame,
    cache: ContextCounts,
    shard_fn: Callable[[pa.Table, PrecomputedPredictions], pa.Table],
    schema: str,
    unseen: bool,
) -> DataFrame:
    """Apply `shard_fn` to each shard (`share`) of snippets, with predictions from all `contexts`.

    Each shard requests the keys that miss the cache, and requests are cogrouped with the counts by
    bucket. A bucket is a range of context hashes, so responses align with the shard's sorted keys.
    """
    num_buckets = 1 + contexts.count // _PAIRS_PER_BUCKET

    def get_shard_keys(shard: pa.Table) -> np.ndarray:
        return distinct_keys(
            shard["snippet"].combine_chunks(), shard["at_seam"].to_numpy()
        )

    def build_requests(shard: pa.Table) -> pa.Table:
        keys = get_shard_keys(shard)
        keys = keys[~cache.holds(keys)]
        bucket_ids = ((keys >> 33) * num_buckets >> 31).view(np.int64)
        starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
        shard_ids = np.full(len(starts), shard["share"][0].as_py())
        requested_keys = arrays.to_list_array(
            keys.view(np.int64), np.append(starts, len(keys))
        )
        return pa.table(
            {"asker": shard_ids, "bucket": bucket_ids[starts], "keys": requested_keys}
        )

    def resolve_requests(requests: pa.Table, pair_counts: pa.Table) -> pa.Table:
        requested_keys = requests["keys"].combine_chunks()
        results = _context_counts(pair_counts).look_up(
            requested_keys.flatten().to_numpy().view(np.uint64), unseen
        )
        offsets = arrays.lengths_to_offsets(arrays.value_lengths(requested_keys))
        columns = [
            requests["asker"],
            requests["bucket"],
            *(arrays.to_list_array(values, offsets) for values in results),
        ]
        return pa.table(columns, ["asker", "bucket", "logits", "known"])

    def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        keys, responses = get_shard_keys(shard), responses.sort_by("bucket")
        is_cached = cache.holds(keys)
        logits = np.empty(len(keys), np.int64)
        known = np.empty(len(keys), np.int8)
        logits[is_cached], known[is_cached] = cache.look_up(keys[is_cached], unseen)
        logits[~is_cached], known[~is_cached] = (
            responses[name].combine_chunks().flatten().to_numpy()
            for name in ("logits", "known")
        )
        return shard_fn(shard, PrecomputedPredictions(keys, logits, known))

    def repartition_and_group(
        rows: DataFrame, key_column: str, num_groups: int
    ) -> GroupedData:
        return rows.repartition(2 * num_groups, key_column).groupBy(key_column)

    requests = repartition_and_group(sharded, "share", num_shards).applyInArrow(
        build_requests, "asker long, bucket long, keys array<long>"
    )
    pair_counts = contexts.rows.withColumn(
        "bucket", shiftright(shiftrightunsigned("key", 33) * num_buckets, 31)
    )
    responses = (
        repartition_and_group(requests, "bucket", num_buckets)
        .cogroup(repartition_and_group(pair_counts, "bucket", num_buckets))
        .applyInArrow(
            resolve_requests,
            "asker long, bucket long, logits array<long>, known array<byte>",
        )
    )
    return (
        repartition_and_group(sharded, "share", num_shards)
        .cogroup(repartition_and_group(responses, "asker", num_shards))
        .applyInArrow(process_shard, schema)
    )


def _score_snippets(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct snippet with its `count` and its contribution to a text's totals."""
    snippets, totals = _distinct_snippets(docs)
    num_shards = text_task_count(docs, totals["bytes"], _SHARD_BYTES)
    parameters = model.parameters
    # Boundaries that differ only in their last byte have the same contexts, so co-locate them.
    boundary_prefix = when(col("at_seam"), substring("snippet", 1, _BOUNDARY_BYTES))
    sharded = snippets.withColumn(
        "share", pmod(xxhash64(coalesce(boundary_prefix, "snippet")), num_shards)
    )

    def score_shard(shard: pa.Table, predictions: PrecomputedPredictions) -> pa.Table:
        bits = Mixer(parameters).cost(
            predictions, shard["snippet"].combine_chunks(), shard["at_seam"].to_numpy()
        )
        return shard.select(["at_seam", "snippet", "count"]).append_column(
            "bits", pa.array(bits)
        )

    schema = "at_seam boolean, snippet binary, count long, bits double"
    costs = _map_shards(
        sharded,
        num_shards,
        model.contexts,
        model.predictors,
        score_shard,
        schema,
        unseen=False,
    )
    training_counts = model.vocabulary.selectExpr(
        "false AS at_seam", "snippet", "count AS trained"
    )
    snippet_scores = costs.join(
        training_counts, ["at_seam", "snippet"], "left"
    ).withColumns(
        {
            "known": isnotnull("trained").cast("long"),
            "logs": log10(zeroifnull("trained") + 1),
        }
    )
    return materialize(snippet_scores.drop("trained"), "priced-snippets")


def _train_mixer(
    snippets: DataFrame,
    totals: dict[str, int],
    contexts: CountedFrame,
    cache: ContextCounts,
) -> np.ndarray:
    """Train one mixer per shard and return the weighted average of their parameters.

    Frequent snippets are spread across shards so that every shard is a representative sample.
    """
    count_per_sample = max(1, 2 * totals["tokens"] // max(totals["rows"], 1))
    num_shards = 1 + totals["bytes"] // _SHARD_BYTES
    num_samples = ceil(col("count") / count_per_sample)
    num_replicas = least(num_samples, lit(num_shards))
    base_shard = pmod(xxhash64("snippet"), lit(num_shards))
    sharded = snippets.withColumn(
        "turn", explode(sequence(lit(1), num_replicas))
    ).select(
        "at_seam",
        "snippet",
        ((base_shard + col("turn")) % num_shards).alias("share"),
        (col("count") / num_replicas / count_per_sample).alias("weight"),
    )

    def train_shard(shard: pa.Table, predictions: PrecomputedPredictions) -> pa.Table:
        shard = shard.sort_by([("at_seam", "ascending"), ("snippet", "ascending")])
        weights = shard["weight"].to_numpy()
        repeats = np.ceil(weights).astype(np.int64)
        order = np.random.default_rng(0).permutation(arrays.parent_indices(repeats))
        mixer = Mixer()
        update_weights = mixer.learn(
            predictions,
            shard["snippet"].combine_chunks().take(order),
            shard["at_seam"].to_numpy()[order],
            (weights / repeats).astype(np.float32)[order],
        )
        updated = np.flatnonzero(update_weights)
        return pa.table(
            {
                "place": updated,
                "value": mixer.parameters[updated],
                "say": update_weights[updated],
            }
        )

    schema = "place long, value float, say double"
    averaged = (
        _map_shards(
            sharded, num_shards, contexts, cache, train_shard, schema, unseen=True
        )
        .groupBy("place")
        .agg((F.sum(col("value") * col("say")) / F.sum("say")).alias("value"))
        .toArrow()
    )
    parameters = Mixer().parameters
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return parameters


def _extract_snippets(
    texts: pa.Array,
) -> tuple[arrays.EncodedWords, arrays.EncodedWords]:
    """Return each text's tokens and boundaries (a token's preceding bytes plus its first byte)."""
    words = arrays.tokenize_lowercase(texts)
    word_tokens = pc.binary_join_element_wise(words.distinct, b"", b" ")
    tokens = arrays.EncodedWords(
        pa.concat_arrays([word_tokens, pa.array([_END_MARKER])]),
        np.insert(words.codes, words.offsets[1:], len(word_tokens)),
        words.offsets + np.arange(len(words.offsets)),
    )
    data, offsets = arrays.flatten_bytes(tokens.distinct)
    suffixes = np.zeros((len(tokens.distinct), 8), np.uint8)
    positions = offsets[1:, None] + np.arange(-_BOUNDARY_BYTES, 0)
    suffixes[:, :_BOUNDARY_BYTES] = np.where(
        positions >= offsets[:-1, None], data.take(positions, mode="clip"), ord(" ")
    )
    first_bytes = data[offsets[:-1]].astype("<i8") << 8 * _BOUNDARY_BYTES
    # Each text's first token follows an end token; the first text wraps around to the last text's.
    boundaries = (
        suffixes.view("<i8").ravel()[np.roll(tokens.codes, 1)]
        | first_bytes[tokens.codes]
    )
    boundaries = pa.array(boundaries).dictionary_encode()
    boundary_bytes = (
        boundaries.dictionary.to_numpy()
        .view(np.uint8)
        .reshape(-1, 8)[:, : _BOUNDARY_BYTES + 1]
    )
    distinct = arrays.to_binary_array(
        boundary_bytes.ravel(),
        np.arange(len(boundary_bytes) + 1) * (_BOUNDARY_BYTES + 1),
    )
    return tokens, arrays.EncodedWords(
        distinct, boundaries.indices.to_numpy(), tokens.offsets
    )


def _count_snippets(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", 4 * arrays.SLICE_BYTES):
        for is_boundary, snippets in zip(
            (False, True), _extract_snippets(batch["text"])
        ):
            columns = [
                np.full(len(snippets.distinct), is_boundary),
                snippets.distinct,
                np.bincount(snippets.codes),
            ]
            yield pa.record_batch(columns, ["at_seam", "snippet", "count"])


def _count_contexts(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "snippet", _COUNT_BATCH_BYTES):
        counts = batch["count"].to_numpy()
        for events in iter_byte_events(
            batch["snippet"], batch["at_seam"].to_numpy(zero_copy_only=False)
        ):
            for contexts in events.contexts:
                keys = pa.array(
                    (contexts | events.byte).view(np.int64)
                ).dictionary_encode()
                sums = np.bincount(keys.indices.to_numpy(), counts[events.snippet])
                yield pa.record_batch(
                    [keys.dictionary, sums.astype(np.int64)], ["key", "count"]
                )


def _score_batches(
    common_words: pa.Table, common_boundaries: pa.Table, batches: Batches
) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", 4 * arrays.SLICE_BYTES):
        tokens, boundaries = _extract_snippets(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "bytes": arrays.sums(
                arrays.value_lengths(tokens.distinct)[tokens.codes], tokens.offsets
            ),
            **dict.fromkeys(_SUM_COLUMNS, 0),
        }
        for kind, snippets, cache in (
            ("words", tokens, common_words),
            ("seams", boundaries, common_boundaries),
        ):
            cache_indices = pc.index_in(
                snippets.distinct, cache["snippet"].cast(pa.binary())
            )
            for name in _SUM_COLUMNS:
                values = cache[name].take(cache_indices).fill_null(0).to_numpy()
                columns[name] += arrays.sums(values[snippets.codes], snippets.offsets)
            cache_misses = np.flatnonzero(
                cache_indices.is_null().to_numpy(zero_copy_only=False)[snippets.codes]
            )
            columns[f"rare_{kind}"] = arrays.to_list_array(
                snippets.distinct.take(snippets.codes[cache_misses]),
                np.searchsorted(cache_misses, snippets.offsets),
            )
        yield pa.record_batch(columns)
