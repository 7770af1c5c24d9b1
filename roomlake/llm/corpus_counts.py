"""Exact corpus counts of words or byte n-grams, and per-document sums of their values.

The lookup tables grow with the corpus and can't be broadcast, while a plain join would shuffle
every occurrence and be skewed by frequent keys. Instead, frequent keys (bounded in number and
length) are broadcast and looked up map-side, and only rare keys are joined.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import list_array, row_sums, iter_text_slices
from roomlake.llm.frames import (
    materialize_with_row_ids,
    ship_library,
    stored,
    sanitize_text,
)
from roomlake.operators.joins import never_broadcast

# Maps a batch of texts to a flat array of keys and each text's offset into it.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

COMMON_KEYS = 2**18
_COMMON_KEY_BYTES = 64
_MAX_PENDING_KEYS = 2**20


def count_keys(
    docs: DataFrame, train_filter: Column, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all texts (``uses``) and in the training texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                keys, offsets = extract_keys(batch["text"][rows])
                is_train = batch["learn"][rows].to_numpy(zero_copy_only=False)
                pending.append(
                    _sum_counts_by_key(
                        keys, None, np.repeat(is_train, np.diff(offsets))
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_KEYS:
                    pending = [_merge_partial_counts(pending)]
                    if len(pending[0]) > _MAX_PENDING_KEYS // 2:
                        yield pending.pop()
        if pending:
            yield _merge_partial_counts(pending)

    ship_library(docs.sparkSession)
    texts = docs.select(
        sanitize_text().alias("text"), train_filter.eqNullSafe(True).alias("learn")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"key {key_type}, uses long, count long"
    )
    return stored(
        partial_counts.groupBy("key").agg(
            *[F.sum(c).alias(c) for c in ("uses", "count")]
        )
    )


def sum_values(
    docs: DataFrame,
    keep: Sequence[str],
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_keys`` and the sum of each value column per document.

    ``lookup_df`` has ``key`` and ``uses`` from ``count_keys``, plus any number of value columns
    of type double.
    """
    value_cols = [name for name in lookup_df.columns if name not in ("key", "uses")]
    is_common = _is_frequent(lookup_df) & (F.length("key") <= _COMMON_KEY_BYTES)
    common_lookup = docs.sparkSession.sparkContext.broadcast(
        lookup_df.filter(is_common).drop("uses").toArrow()
    )
    fields = [f"rare array<{dict(lookup_df.dtypes)['key']}>", "n_keys long"]

    def lookup_common_keys(texts: pa.Array) -> pa.StructArray:
        keys, offsets = extract_keys(texts)
        lookup_indices = (
            pc.index_in(keys, common_lookup.value["key"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        sums = [
            row_sums(np.append(common_lookup.value[c], 0.0)[lookup_indices], offsets)
            for c in value_cols
        ]
        columns = [
            list_array(keys.take(rare_indices), np.searchsorted(rare_indices, offsets)),
            np.diff(offsets),
        ]
        return pa.StructArray.from_arrays(
            [*columns, *sums], ["rare", "n_keys", *value_cols]
        )

    @F.arrow_udf(", ".join([*fields, *(f"{name} double" for name in value_cols)]))
    def sum_common_values(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [lookup_common_keys(texts[rows]) for rows in iter_text_slices(texts)]
        )

    partial_sums = materialize_with_row_ids(
        docs.select(
            F.struct(*keep).alias("kept"),
            sum_common_values(sanitize_text()).alias("sums"),
        )
    )
    rare_sums = (
        never_broadcast(
            partial_sums.select("row_id", F.explode("sums.rare").alias("key"))
        )
        .join(lookup_df.filter(~is_common), "key")
        .groupBy("row_id")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    totals = [
        (F.col("sums")[name] + F.coalesce(name, F.lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums.join(rare_sums, "row_id", "left").select(
        "kept.*", "sums.n_keys", *totals
    )


def _is_frequent(key_counts: DataFrame) -> Column:
    """Build a ``uses`` filter matching at most ``COMMON_KEYS`` keys, from a 256-bin histogram."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    total_keys = 0
    for bin_id, n_keys in sorted(
        key_counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        total_keys += n_keys
        if total_keys > COMMON_KEYS:
            return frequency_bin > bin_id
    return F.lit(True)


def _sum_counts_by_key(
    keys: pa.Array, uses: np.ndarray | None, count: np.ndarray
) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    sums = [
        np.bincount(encoded.indices, weights).astype(np.int64)
        for weights in (uses, count)
    ]
    return pa.record_batch([encoded.dictionary, *sums], ["key", "uses", "count"])


def _merge_partial_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    keys, uses, count = pa.concat_batches(batches).columns
    return _sum_counts_by_key(keys, uses.to_numpy(), count.to_numpy())
