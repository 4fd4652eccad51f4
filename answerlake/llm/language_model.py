"""Score texts with a class-factored log-bilinear language model over the full vocabulary.

Each text is tokenized into its words plus an end-of-sequence (EOS) token, and

    P(token | context) = P(class of token | classes of context) * P(token | its class).

The first factor is the neural model in ``log_bilinear``. EOS and the most frequent words each have
their own class. All other words are grouped by their two-byte suffix, a strong signal of language
and part of speech. The second factor uses additive smoothing, with one pseudocount per class
reserved for out-of-vocabulary words. Both are normalised, and the vocabulary is never truncated.

The vocabulary is a table of word hashes that grows with the corpus. Its most frequent rows are
broadcast and the remaining words are looked up with a join, which avoids shuffling hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, size

from answerlake.llm.frames import collect_most_frequent, with_row_handles
from answerlake.llm.log_bilinear import LogBilinear, TrainingConfig, train
from answerlake.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    find,
    list_array,
    map_batches,
    segment_sums,
    split_words,
    text_chunks,
)
from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

# Additive smoothing pseudocount, applied to both seen and unseen tokens.
SMOOTHING = 0.1

_END_CLASS = 0
_OTHER_CLASS = 1
_N_FIXED_CLASSES = 2
_ROWS_PER_AGGREGATION = 1_000_000
_PARTIAL_SCORE_SCHEMA = (
    "doc_id LONG, n_tokens LONG, by_class DOUBLE, by_count DOUBLE, rare ARRAY<LONG>"
)


@dataclass(frozen=True)
class WordClasses:
    """Word-to-class mapping: sorted word hashes and sorted suffixes, with one class for each."""

    words: np.ndarray
    endings: np.ndarray

    def __len__(self) -> int:
        return _N_FIXED_CLASSES + len(self.words) + len(self.endings)

    def of(self, hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the class of each word."""
        classes = self.of_endings(suffixes)
        found, indices = find(self.words, hashes)
        classes[found] = _N_FIXED_CLASSES + len(self.endings) + indices
        return classes

    def of_endings(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the class of each suffix, used for words without a dedicated class."""
        classes = np.full(1 << 16, _OTHER_CLASS)
        classes[self.endings] = _N_FIXED_CLASSES + np.arange(len(self.endings))
        return classes[suffixes]

    def ngrams(self, words: TokenizedTexts, n_context: int) -> np.ndarray:
        """Return the class n-gram ending at each token. Texts are left-padded with EOS."""
        word_classes = self.of(words.hashes, _extract_suffixes(words))[words.codes]
        tokens = np.insert(word_classes, words.bounds[1:], _END_CLASS)
        starts = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
        ngrams = tokens.copy()
        for distance in range(1, n_context + 1):
            tokens = np.roll(tokens, 1)
            tokens[starts] = _END_CLASS
            ngrams += tokens * len(self) ** distance
        return ngrams


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``class_masses`` holds the smoothed count of each class."""

    vocabulary: DataFrame
    frequent: Broadcast
    classes: WordClasses
    class_masses: np.ndarray
    network: LogBilinear
    n_tokens: int
    n_distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (the in-vocabulary token count), ``score``
        (the text's log10 probability) and ``base_score`` (the same under a smoothed unigram
        baseline). A null or empty text is scored as a single EOS token. Rows are scored
        independently, even if their ids are null or duplicated. Other columns are ignored.
        """
        partial_scores = with_row_handles(_score_frequent_words(documents, self))
        rare_words = partial_scores.select("handle", explode("rare").alias("word"))
        rare_scores = (
            skew_join(rare_words, self.vocabulary, ["word"])
            .groupBy("handle")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") + SMOOTHING)).alias("by_rare_count"),
            )
        )
        n_tokens = col("n_tokens")
        n_unseen = size("rare") - coalesce("n_found", lit(0))
        log_count_sum = (
            col("by_count")
            + coalesce("by_rare_count", lit(0.0))
            + n_unseen * float(np.log10(SMOOTHING))
        )
        total_mass = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        return partial_scores.join(rare_scores, "handle", "left").select(
            "doc_id",
            "n_tokens",
            (n_tokens - n_unseen - int(self.n_tokens == 0)).alias("n_known"),
            (log_count_sum - n_tokens * float(np.log10(total_mass))).alias(
                "base_score"
            ),
            (log_count_sum + col("by_class")).alias("score"),
        )


def fit_language_model(
    documents: DataFrame,
    *,
    n_classes: int = 256,
    n_context: int = 2,
    dimensions: int = 16,
    max_broadcast_words: int = 500_000,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit on the full ``text`` of every row in two scans: word counts, then class n-gram counts.

    ``max_broadcast_words`` limits the words collected and broadcast (20 bytes each). Rows are not
    deduplicated. Empty input produces a model that treats every token as out of vocabulary.
    """
    if (
        n_classes < _N_FIXED_CLASSES
        or n_context < 1
        or n_classes ** (n_context + 1) >= 1 << 63
    ):
        raise ValueError(
            "need two classes and a context, with n-grams that fit in 63 bits"
        )
    texts = documents.select(col("text").alias("text"))
    vocabulary = materialize(
        map_batches(texts, _count_words, "word LONG, ending INT, count LONG")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: there are at most 65,536 suffixes.
    suffix_stats = (
        vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    )
    frequent = collect_most_frequent(vocabulary, max_broadcast_words).sort_by("word")
    n_texts = texts.count()
    classes, masses = _choose_classes(frequent, suffix_stats, n_classes, n_texts)
    _, tokens_per_suffix, words_per_suffix = (
        column.to_numpy() for column in suffix_stats.columns
    )
    n_tokens = int(tokens_per_suffix.sum()) + n_texts

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (split_words(chunk["text"]) for chunk in text_chunks(batches))
        ngrams = (classes.ngrams(words, n_context) for words in chunks)
        return _preaggregate_counts(
            (np.unique(chunk, return_counts=True) for chunk in ngrams), ["ngram"]
        )

    network = LogBilinear.untrained(
        masses / masses.sum(), n_context, dimensions, training.seed
    )
    ngram_counts = map_batches(texts, count_ngrams, "ngram LONG, count LONG")
    return LanguageModel(
        vocabulary=vocabulary.drop("ending"),
        frequent=texts.sparkSession.sparkContext.broadcast(
            (frequent["word"].to_numpy(), frequent["count"].to_numpy(), n_texts)
        ),
        classes=classes,
        class_masses=masses,
        network=train(network, ngram_counts, n_tokens, training),
        n_tokens=n_tokens,
        n_distinct=int(words_per_suffix.sum()) + (n_texts > 0),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    chunks = (split_words(chunk["text"]) for chunk in text_chunks(batches))
    counts = (
        (words.hashes, _extract_suffixes(words), np.bincount(words.codes))
        for words in chunks
    )
    return _preaggregate_counts(counts, ["word", "ending"])


def _preaggregate_counts(batches: Iterable[tuple], keys: list[str]) -> Iterator[list]:
    """Sum counts by key before the shuffle (a map-side combine), using a bounded buffer."""

    def sum_by_key(tables: list[pa.Table]) -> list:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return [sums[name].combine_chunks() for name in (*keys, "n_sum")]

    buffer = []
    for batch in batches:
        buffer.append(pa.table(list(batch), [*keys, "n"]))
        if sum(map(len, buffer)) >= _ROWS_PER_AGGREGATION:
            yield sum_by_key(buffer)
            buffer = []
    if buffer:
        yield sum_by_key(buffer)


def _extract_suffixes(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(b" " + b" ".join(words.distinct) + b" ", np.uint8).astype(
        np.int32
    )
    ends = np.flatnonzero(data == ord(" "))[1 : len(words.distinct) + 1]
    return data[ends - 2] << 8 | data[ends - 1]


def _choose_classes(
    frequent: pa.Table, suffix_stats: pa.Table, n_classes: int, n_texts: int
) -> tuple[WordClasses, np.ndarray]:
    """Return the classes (a third for words, the rest for suffixes) and their smoothed counts."""
    n_free = n_classes - _N_FIXED_CLASSES
    top = frequent.sort_by([("count", "descending"), ("word", "ascending")])[
        : n_free // 3
    ]
    words, word_suffixes, word_counts = (
        column.to_numpy() for column in top.sort_by("word").columns
    )
    suffixes, n_tokens, n_words = (column.to_numpy() for column in suffix_stats.columns)
    suffix_masses = np.zeros(1 << 16)
    suffix_masses[suffixes] = n_tokens + SMOOTHING * n_words
    np.subtract.at(suffix_masses, word_suffixes, word_counts + SMOOTHING)
    top_suffixes = np.argsort(-suffix_masses, kind="stable")[: n_free - len(words)]
    classes = WordClasses(
        words, np.sort(top_suffixes[suffix_masses[top_suffixes] >= 1])
    )
    masses = np.bincount(classes.of_endings(np.arange(1 << 16)), suffix_masses)
    masses[_END_CLASS] = n_texts
    return classes, np.concatenate([masses, word_counts]) + SMOOTHING


def _score_frequent_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores map-side, and list the rare words that need a vocabulary join."""
    frequent = model.frequent
    classes = model.classes
    network = model.network
    log_masses = np.log(model.class_masses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        hashes, counts, n_eos = frequent.value
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            n_tokens = np.diff(words.bounds) + 1
            ngrams = classes.ngrams(words, network.n_context)
            class_scores = (
                network.log_probabilities(ngrams) - log_masses[ngrams % len(classes)]
            )
            found, indices = find(hashes, words.hashes)
            log_counts = np.zeros(len(found))
            log_counts[found] = np.log10(counts[indices] + SMOOTHING)
            is_rare = ~found[words.codes]
            yield [
                chunk["doc_id"],
                n_tokens,
                segment_sums(class_scores, lengths_to_offsets(n_tokens)) / np.log(10),
                segment_sums(log_counts[words.codes], words.bounds)
                + np.log10(n_eos + SMOOTHING),
                list_array(
                    words.hashes[words.codes[is_rare]],
                    lengths_to_offsets(is_rare)[words.bounds],
                ),
            ]

    texts = documents.select(col("doc_id").cast("long"), col("text").alias("text"))
    return map_batches(texts, score_partition, _PARTIAL_SCORE_SCHEMA)
