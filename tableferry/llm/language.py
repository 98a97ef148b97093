"""Language identification that scores known words and backs off to character n-grams.

The method follows HeLI (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from tableferry.functions.names import column
from tableferry.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_byte_buffer,
    from_byte_buffer,
)
from tableferry.llm.frames import checkpoint_df, pack_rows, unpack_rows
from tableferry.llm.salting import salted_join

UNDETERMINED = "und"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
WHOLE_WORD = 0
# Smoothing: a feature unseen in a language gets the lowest possible frequency for its type divided by this.
UNSEEN_DISCOUNT = 5
WORDS_PER_BATCH = 1_000_000
MAX_MODEL_BYTES = 128 * 1024 * 1024
ENTRY_BYTES = 24


@dataclass(frozen=True)
class LanguageModel:
    """Word and character n-gram statistics for language identification.

    ``languages`` is ordered most frequent first. ``features`` holds the vocabularies: words, then
    n-grams by n, with feature ids numbered consecutively across them. For each language, ``entries``
    holds the ids of its observed features and their log-frequency gain over an unseen feature.
    """

    languages: list[str]
    features: list[pa.Array]
    entries: list[tuple[np.ndarray, np.ndarray]]


def train_language_model(
    docs: DataFrame,
    max_n: int = 4,
    max_rows: int = 10_000,
    max_bytes: int = MAX_MODEL_BYTES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model by counting words and n-grams of up to ``max_n`` characters in labelled rows.

    At most ``max_rows`` distinct rows are sampled by hash, roughly balanced across languages. The
    model size is measured before collecting, and the sample is halved until the model fits in
    ``max_bytes``. Raises ``ValueError`` if even a single row exceeds the limit. Rows with a null
    language or no letters are ignored, and duplicate rows count once.
    """
    labelled_df = docs.select(column(lang).alias("lang"), column(text).alias("text"))
    labelled_df = labelled_df.where(isnotnull("lang") & col("text").rlike(WORD_PATTERN))
    labelled_df = labelled_df.withColumn("draw", xxhash64("lang", "text"))
    hashes_df = checkpoint_df(labelled_df.select("lang", "draw").distinct())
    while max_rows > 0:
        sample_df = labelled_df.join(
            broadcast(_sample_by_language(hashes_df, max_rows)), "draw", "semi"
        ).distinct()
        counts = checkpoint_df(_count_features(sample_df, max_n))
        n_bytes = F.sum(octet_length("lang") + octet_length("feature") + ENTRY_BYTES)
        if (counts.agg(n_bytes).collect()[0][0] or 0) <= max_bytes:
            return _model(counts.toArrow(), max_n)
        max_rows = min(max_rows, hashes_df.count()) // 2
    raise ValueError(f"not one row gives a model of at most {max_bytes} bytes")


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to each row, without a shuffle.

    Each word contributes its log frequency in each language; texts and words are never truncated.
    An out-of-vocabulary word contributes the mean over its known n-grams, using the largest n that
    has a match.

    Null text, text without letters, and any text scored by an empty model get ``und`` and 0. Ties
    go to the more frequent language. Duplicate rows get the same prediction, empty input returns
    an empty result, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.languages, model.features, model.entries))

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(pc.list_value_length(texts).to_numpy()) // WORDS_PER_BATCH
        offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        batches = (texts[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.concat_arrays(
            [_predict(batch, *broadcast_model.value) for batch in batches]
        )

    predictions_df = pack_rows(docs, best=predict(_words(column(text))))
    return unpack_rows(
        predictions_df, lang_pred=col("best.lang"), score=col("best.score")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def _sample_by_language(hashes_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest-ranked hashes in each language, estimating rank from the hash value."""
    lang_counts = checkpoint_df(
        hashes_df.groupBy("lang").agg(count("*").alias("n_rows"))
    )
    approx_rank = (col("draw") / 2.0**64 + 0.5) * (col("n_rows") - 1)
    ranked_df = salted_join(
        hashes_df, lang_counts, "lang", lang_counts, ["draw"]
    ).orderBy(approx_rank, "draw")
    return ranked_df.limit(max_rows).select("draw")


def _count_features(df: DataFrame, max_n: int) -> DataFrame:
    """Count words per language, then derive character n-gram counts from the space-padded words."""
    words = df.select("lang", explode(_words(col("text"))).alias("word"))
    padded = concat(lit(" "), col("word"), lit(" "))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?=(.{{{n}}})).")) for n in range(1, max_n + 1)
    )
    features_by_n = posexplode(array(array("word"), *ngrams)).alias("n", "features")
    return (
        words.groupBy("lang", "word")
        .count()
        .select("lang", "count", features_by_n)
        .withColumn("feature", explode("features"))
        .where(col("feature") != " ")
        .groupBy("lang", "n", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _model(counts: pa.Table, max_n: int) -> LanguageModel:
    word_counts = counts.filter(pc.field("n") == WHOLE_WORD)
    lang_counts = word_counts.group_by("lang").aggregate([("count", "sum")])
    languages = lang_counts.sort_by(
        [("count_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    lang_ids = pc.index_in(counts["lang"], languages).to_numpy()
    ngram_sizes = counts["n"].to_numpy()

    features = []
    feature_ids = np.zeros(len(counts), np.int32)
    gains = np.zeros(len(counts), "f4")
    for indices in (np.flatnonzero(ngram_sizes == n) for n in range(max_n + 1)):
        encoded = counts["feature"].take(indices).combine_chunks().dictionary_encode()
        feature_ids[indices] = sum(map(len, features)) + encoded.indices.to_numpy()
        features.append(encoded.dictionary.cast(pa.large_binary()))
        feature_counts = counts["count"].to_numpy()[indices]
        totals = np.bincount(lang_ids[indices], feature_counts, minlength=1)
        gains[indices] = np.log(
            feature_counts / totals[lang_ids[indices]] * totals.max() * UNSEEN_DISCOUNT
        )

    order = np.argsort(lang_ids)
    offsets = lengths_to_offsets(np.bincount(lang_ids))
    rows_by_lang = (order[start:end] for start, end in zip(offsets, offsets[1:]))
    return LanguageModel(
        languages.to_pylist(),
        features,
        [(feature_ids[rows], gains[rows]) for rows in rows_by_lang],
    )


def _predict(
    texts: pa.ListArray, languages: list, features: list, entries: list
) -> pa.StructArray:
    """Predict each text's language, scoring one language at a time to bound memory use."""
    lengths = pc.list_value_length(texts).to_numpy()
    words = texts.flatten().dictionary_encode()
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    token_ids = words.indices.to_numpy()
    word_ids, feature_ids, weights = _match_known_features(
        words.dictionary.cast(pa.large_binary()), features
    )

    labels = np.full(len(texts), UNDETERMINED, object)
    best_scores, log_normalizer = np.full((2, len(texts)), -np.inf)
    for language, (lang_feature_ids, lang_gains) in zip(languages, entries):
        gains = np.zeros(sum(map(len, features)), np.float32)
        gains[lang_feature_ids] = lang_gains
        word_scores = np.bincount(
            word_ids, gains[feature_ids] * weights, len(words.dictionary)
        )
        scores = np.bincount(text_ids, word_scores[token_ids], len(texts))
        labels[(scores > best_scores) & (lengths > 0)] = language
        best_scores = np.maximum(best_scores, scores)
        log_normalizer = np.logaddexp(log_normalizer, scores)

    posterior = (
        np.exp(best_scores - log_normalizer) * (lengths > 0)
        if languages
        else np.zeros(len(texts))
    )
    columns = [pa.array(labels, pa.string()), pa.array(posterior)]
    return pa.StructArray.from_arrays(columns, ["lang", "score"])


def _match_known_features(
    words: pa.Array, features: list[pa.Array]
) -> list[np.ndarray]:
    """Look up words with n-gram backoff and return the word ids, feature ids and weights."""
    feature_offsets = lengths_to_offsets(list(map(len, features)))
    unmatched_ids = np.arange(len(words))
    matches = []
    for n in (WHOLE_WORD, *range(len(features) - 1, 0, -1)):
        candidates, word_indices = _extract_features(words.take(unmatched_ids), n)
        vocab_indices = pc.index_in(candidates, features[n]).fill_null(-1).to_numpy()
        vocab_indices, word_indices = (
            vocab_indices[vocab_indices >= 0],
            word_indices[vocab_indices >= 0],
        )
        n_known = np.bincount(word_indices, minlength=len(unmatched_ids))
        matches.append(
            (
                unmatched_ids[word_indices],
                feature_offsets[n] + vocab_indices,
                1 / n_known[word_indices],
            )
        )
        unmatched_ids = unmatched_ids[n_known == 0]
    return list(map(np.concatenate, zip(*matches)))


def _extract_features(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the whole words or their character n-grams, with the source word index of each."""
    if n == WHOLE_WORD:
        return words, np.arange(len(words))
    space, separator = (pa.scalar(value, words.type) for value in (b" ", b""))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    # In UTF-8 a character begins at every byte that is not 10xxxxxx.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    starts, ends = char_offsets[:-n], char_offsets[n:]
    word_indices = np.searchsorted(offsets, starts, "right") - 1
    within_word = ends <= offsets[word_indices + 1]
    sizes = (ends - starts)[within_word]
    return (
        from_byte_buffer(
            data[expand_ranges(starts[within_word], sizes)], lengths_to_offsets(sizes)
        ),
        word_indices[within_word],
    )
