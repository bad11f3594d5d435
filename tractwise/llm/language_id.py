"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
interleaved, so each cell is a bitmask of languages. The bitwise AND of an n-gram's cells tests
membership in all languages at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    shiftright,
    struct,
)

from tractwise.llm.counting import partial_sums
from tractwise.llm.hashing import hash_multipliers
from tractwise.llm.scratch import scratch
from tractwise.llm.text import (
    to_list_array,
    column,
    build_normalisation_table,
    batch_texts,
    limit_arrow_batch_size,
    utf8,
    with_text_metrics,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4, 5)
_NUM_HASHES = 2
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 12, 22

# Non-alphabetic ASCII characters carry no information about the language.
_NORMALISATION_TABLE = build_normalisation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)

# Row m holds the eight bits of the mask m.
_MASK_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters. Bit ``i % 8`` of ``masks[i // 8]`` corresponds to ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _MASK_BITS for plane in self.masks
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.masks.shape[1]
        ) ** _NUM_HASHES


def fit_language_filters(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    min_rate: float = 1e-6,
    min_ratio: float = 0.2,
    max_bytes: int = 32 << 20,
) -> LanguageFilters:
    """Fit Bloom filters on all rows that have a language label and contain letters.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate`` and
    at least ``min_ratio`` times that in any other language. This excludes quotations and label
    noise, and caps each filter at ``1 / min_rate`` entries regardless of corpus size. The filters
    use at most ``max_bytes`` in total; with many languages, each gets fewer cells.
    """
    labelled = docs.select(
        column(language).cast("string").alias("lang"), utf8(text).alias("text")
    )
    partial_counts = limit_arrow_batch_size(
        labelled.filter("lang IS NOT NULL")
    ).mapInArrow(
        lambda batches: partial_sums(_count_ngrams(batches)),
        "lang string, gram long, n long",
    )
    with scratch(docs.sparkSession) as materialise:
        counts = materialise(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = materialise(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        num_planes = -(-totals.count() // 8)
        cell_bits = min(
            _MOST_CELL_BITS, (max_bytes // max(num_planes, 1)).bit_length() - 1
        )
        if cell_bits < _FEWEST_CELL_BITS:
            raise ValueError(
                f"filters for {8 * num_planes} languages need more than {max_bytes} bytes"
            )

        rate = col("n") / col("total")
        selected_ngrams = (
            counts.join(broadcast(totals), "lang")
            .withColumn("best_rate", F.max(rate).over(Window.partitionBy("gram")))
            .filter((rate >= min_rate) & (rate >= min_ratio * col("best_rate")))
        )
        languages = tuple(sorted(row.lang for row in totals.collect()))
        return LanguageFilters(
            languages, _build_masks(selected_ngrams, languages, cell_bits)
        )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction of n-grams that match that language.

    Hit rates are corrected for false positives, so a saturated filter has no advantage. Ties go to
    the language that sorts first. Texts that are null or have no letters are labelled ``und`` with
    score 0, as are all texts if ``filters`` has no languages.
    """
    if not filters.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    masks_broadcast = docs.sparkSession.sparkContext.broadcast(filters.masks)
    languages = np.array(filters.languages, object)
    fp_rates = filters.false_positive_rates()

    def identify_batch(texts: list[bytes]) -> tuple:
        hits, totals = _count_filter_hits(texts, masks_broadcast.value)
        hit_rates = hits[:, : len(languages)] / np.maximum(totals, 1)[:, None]
        hit_rates = (hit_rates - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).eps
        )
        has_letters = [
            any(map(str.isalpha, doc.decode(errors="replace"))) for doc in texts
        ]
        return (
            np.where(has_letters, languages[hit_rates.argmax(axis=1)], UNDETERMINED),
            np.where(has_letters, hit_rates.max(axis=1).clip(0, 1), 0.0),
        )

    return with_text_metrics(
        docs, text, identify_batch, "lang_pred string, lang_score double", 1 << 17
    )


def _extract_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the n-grams packed as integers and their source text indices."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    normalised = [
        b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""])
        for text in lowercased
    ]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in normalised]
    )
    byte_windows = np.ndarray(
        len(text_indices), "<u8", b"".join(normalised) + bytes(8), strides=(1,)
    ).copy()
    for order in _NGRAM_ORDERS:
        end_text_indices = text_indices[order - 1 :]
        within_text = text_indices[: len(end_text_indices)] == end_text_indices
        yield byte_windows[: len(within_text)][within_text] & np.uint64(
            256**order - 1
        ), end_text_indices[within_text]


def _cells(ngrams: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    """Return the cell index of every n-gram for each hash function."""
    return [
        ((ngrams * multiplier) >> (64 - cell_bits)).view(np.int64)
        for multiplier in hash_multipliers(_NUM_HASHES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in batch_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for ngrams, _ in _extract_ngrams(texts):
                    distinct_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    languages = pa.repeat(language, len(distinct_ngrams))
                    yield pa.table(
                        {"lang": languages, "gram": distinct_ngrams, "n": counts}
                    )


def _build_masks(
    selected_ngrams: DataFrame, languages: tuple[str, ...], cell_bits: int
) -> np.ndarray:
    """Build each language's bitset as 64-bit words on the executors, then interleave the bitsets."""

    @arrow_udf("array<long>")
    def hash_to_cells(ngrams: pa.Array) -> pa.Array:
        cells = np.column_stack(_cells(ngrams.to_numpy().view(np.uint64), cell_bits))
        return to_list_array([_NUM_HASHES] * len(ngrams), cells.ravel())

    bitsets = (
        selected_ngrams.select(
            "lang", explode_outer(hash_to_cells("gram")).alias("cell")
        )
        .groupBy("lang", shiftright("cell", 6).alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
        .groupBy("lang")
        .agg(collect_list(struct("place", "bits")).alias("words"))
        .select("lang", "words.place", "words.bits")
        .toArrow()
    )
    masks = np.zeros((-(-len(languages) // 8), 1 << cell_bits), np.uint8)
    for language, word_indices, bits in zip(*bitsets.columns):
        packed = np.zeros(1 << (cell_bits - 6), "<i8")
        packed[word_indices.values.to_numpy()] = bits.values.to_numpy()
        plane, bit = divmod(languages.index(language.as_py()), 8)
        masks[plane] |= np.unpackbits(packed.view(np.uint8), bitorder="little") << bit
    return masks


def _count_filter_hits(
    texts: list[bytes], masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    histograms = np.zeros((len(masks), len(texts) * 256), np.int64)
    for ngrams, text_indices in _extract_ngrams(texts):
        probes = _cells(ngrams, masks.shape[1].bit_length() - 1)
        for plane, histogram in zip(masks, histograms):
            hit_masks = np.bitwise_and.reduce([plane.take(cells) for cells in probes])
            histogram += np.bincount(
                text_indices * 256 + hit_masks, minlength=len(histogram)
            )
    counts_by_mask = histograms.reshape(len(masks), len(texts), 256)
    return np.hstack(counts_by_mask @ _MASK_BITS), counts_by_mask[0].sum(axis=1)
