import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from tableferry.llm.language import identify_language, train_language_model
from tableferry.llm.queries import predicted_languages
from tests.helpers import bag
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
# Synthetic training sentences.
TRAINING_ROWS = [
    ("en", "the quick brown fox is thinking about the weather and nothing else at all"),
    ("de", "der schnelle braune Fuchs denkt über die Ordnung nach"),
    ("ru", "быстрая лиса думает о погоде 𠀀𠀁𠀂"),
    (None, "zzz zzz zzz"),
    ("xx", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


class ReferenceBackoffModel:
    """Pure-Python reference model that backs off from each word to its character n-grams."""

    def __init__(self, rows):
        self.counts = defaultdict(Counter)
        for (lang, text), n in product({row for row in rows if row[0]}, range(5)):
            for word in self.words(text):
                self.counts[lang, n].update(self.features(word, n))
        self.totals = {key: counts.total() for key, counts in self.counts.items()}
        languages = {lang for lang, _ in self.counts}
        self.languages = sorted(languages, key=lambda lang: -self.totals[lang, 0])

    @staticmethod
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\W\d_]+", (text or "").lower())

    @staticmethod
    def features(word: str, n: int) -> list[str]:
        ngrams = [f" {word} "[start : start + n] for start in range(len(word) + 3 - n)]
        return [ngram for ngram in ngrams if ngram != " "] if n else [word]

    def predict(self, text: str | None) -> tuple[str, float]:
        scores = dict.fromkeys(self.languages, 0.0)
        counts = self.counts
        if not self.words(text):
            return "und", 0.0
        for word in self.words(text):
            for n in (0, 4, 3, 2, 1):
                features = self.features(word, n)
                known_features = [
                    f for f in features if any(counts[lang, n][f] for lang in scores)
                ]
                unseen_prob = 1 / (5 * max(self.totals[lang, n] for lang in scores))
                for lang in scores:
                    probs = [
                        counts[lang, n][f] / self.totals[lang, n] or unseen_prob
                        for f in known_features
                    ]
                    scores[lang] += sum(map(math.log, probs)) / max(
                        len(known_features), 1
                    )
                if known_features:
                    break
        best_lang = max(scores, key=scores.get)
        return best_lang, 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "the",
        "der",
        "thing",
        "zeitung",
        "погода",
        "oe",
        "a e",
        "ne ra",
        "über all",
        "𠀁𠀂",
    ]
    for row in identify_language(make_df(spark, enumerate(texts)), model).collect():
        lang, score = ReferenceBackoffModel(TRAINING_ROWS).predict(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, rel=1e-4))


def test_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 !?", "語", "DER Fuchs! " * 600_000, "th" * 100_000, None]
    docs_df = with_clashing_columns(
        make_df(spark, enumerate(texts)), "score", "best"
    ).coalesce(1)
    rows = collect_by_id(identify_language(docs_df, model).drop("text"))
    assert [rows[n].lang_pred for n in range(7)] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "en",
        "und",
    ]
    assert [rows[n].score for n in range(5)] == pytest.approx([0, 0, 0, 1 / 3, 1])
    assert rows[0].best == "extra"


def test_handles_empty_tables_and_duplicate_rows(spark, model):
    assert identify_language(make_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    result = identify_language(make_df(spark, [(1, "the"), (1, "the")]), empty_model)
    assert bag(result) == bag([(1, "the", "und", 0.0)] * 2)


def test_vocabulary_covers_all_training_words_across_many_languages(spark):
    rows = [(f"language {i}", generate_text(i, 9)) for i in range(300)]
    rows += [("long", "z" * 5000), ("frequent", "often " * 500_000 + "once")]
    model = train_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert set(model.features[0].to_pylist()) == {
        w for _, t in rows for w in t.encode().split()
    }
    predictions_df = identify_language(
        make_df(spark, [*rows[:-1], ("frequent", "once")], LABELLED_SCHEMA), model
    )
    assert all(row.lang_pred == row.lang for row in predictions_df.collect())


def test_caps_training_sample_without_dropping_rare_languages(spark):
    texts = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    training_df = make_df(
        spark,
        [("rare", "z"), *(("common", text) for text in texts * 2)],
        LABELLED_SCHEMA,
    )
    model = train_language_model(training_df, max_n=1, max_rows=40)
    assert (model.languages, len(model.features[0])) == (["common", "rare"], 40)
    assert (
        len(
            train_language_model(training_df, 1, max_rows=40, max_bytes=1200).features[
                0
            ]
        )
        == 20
    )
    with pytest.raises(ValueError):
        train_language_model(training_df, max_rows=1, max_bytes=1)


def test_query_is_accurate_on_held_out_split(spark, corpus_dir):
    predictions = collect_by_id(predicted_languages(spark, corpus_dir))
    docs = read_table_rows(corpus_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {n for n, row in predictions.items() if row.held_out} == {
        d["doc_id"] for d in held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.97 * len(held_out)
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
