import os
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableferry.llm.pair_runs import merge_pair_counts, read_pair_counts, spill_runs
from tableferry.llm.queries import ALIGNED_TOKENIZERS, aligned_tokenizations
from tableferry.llm.token_alignment import SpillConfig, align_corpus
from tableferry.llm.token_links import ID_BITS, Aligner
from tableferry.llm.vocabularies import Vocabulary, VocabularyFile
from tests.helpers import bag
from tests.llm.corpus import (
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

# Synthetic texts covering whitespace, special tokens, byte fallback and the SentencePiece space marker.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces   \n\n and\ttabs \r\n",
    "it's <|endoftext|> or <s> </s> <unk> <0x41> 've",
    "naïve 日本語 🙂🙂 \x00 e\u0301",
    "no\xa0 \xa0break \u2003wide\u3000 \u3000x \x85 y",
    "lost ▁ marker",
    "x" * 3000,
]


def files() -> list[Path]:
    return [Path(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(str(files()[0]))
    byte_level.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(non_printable, 256)
    }
    return byte_level, byte_decoder, SentencePieceProcessor(model_file=str(files()[1]))


@cache
def aligner() -> Aligner:
    return Aligner(*(VocabularyFile.read(path).load() for path in files()))


def plain_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Encode the full text and align it byte by byte, returning both token counts, groups and links."""
    if not text:
        return 0, 0, [], []
    byte_level, byte_decoder, sp_model = tokenizers()
    encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_model.encode(text)
    ids_a = encoding.ids
    bytes_a = [bytes(map(byte_decoder.get, token)) for token in encoding.tokens]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in sp_model.id_to_piece(ids_b)
    ]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return 0, 0, [], []

    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    )
    links = [(ids_a[a], ids_b[b]) for a, b in sorted(set(zip(*byte_to_token)))]
    ends_a, ends_b = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (bytes_a, bytes_b)
    )
    shared_boundaries = sorted(ends_a.keys() & ends_b.keys())
    groups = [
        "|".join(
            ",".join(map(str, ids[ends[start] : ends[end]]))
            for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
        )
        for start, end in zip(shared_boundaries, shared_boundaries[1:])
    ]
    return len(ids_a), len(ids_b), groups, links


def reference_corpus_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    is_best = {pair: count == max_counts[pair[0]] for pair, count in counts.items()}
    documents = [
        (doc_id, n_a, n_b, len(groups), len(links))
        + (sum(map(is_best.get, links)), sum(map(counts.get, links)), ";".join(groups))
        for doc_id, n_a, n_b, groups, links in aligned
    ]
    return documents, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


COMMON_TEXT_FRAGMENTS = [*"   \n\t\xa0\u2003\u3000\x85\x1c.,'sé1日▁", "the", "'ll"]
TEXT_FRAGMENTS = st.sampled_from(COMMON_TEXT_FRAGMENTS) | st.characters(codec="utf-8")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    aligned = aligner().align(
        pa.array([f" {text}".encode() if text else b"" for text in texts])
    )
    expected = list(map(plain_alignment, texts))
    assert aligned.groups.to_pylist() == [
        ";".join(groups) for _, _, groups, _ in expected
    ]
    links = [link for *_, links in expected for link in links]
    assert [divmod(pair, 1 << ID_BITS) for pair in aligned.pairs] == links


def test_invalid_utf8_produces_no_tokens():
    assert aligner().align(pa.array([b" ok \xff", b" ok"])).counts[
        "n_links"
    ].tolist() == [0, 1]


def test_text_is_not_split_when_a_token_spans_words():
    class MultiWordVocabulary(Vocabulary):
        token_bytes = [b" a b", b" a", b" b"]

        def encode(self, texts):
            tokenized = (
                re.findall(b"|".join(self.token_bytes), text.encode()) for text in texts
            )
            return [list(map(self.token_bytes.index, tokens)) for tokens in tokenized]

    aligned = Aligner(MultiWordVocabulary(), MultiWordVocabulary()).align(
        pa.array([b" b a b"])
    )
    assert aligned.groups.to_pylist() == ["2|2;0|0"]


def test_merged_runs_count_each_pair_once_per_document():
    rng = np.random.default_rng(1)
    partial_counts = []
    expected = Counter()
    for _ in range(5):
        docs = [rng.integers(0, 3000, size) for size in (0, 4000, 1, 500)]
        expected.update(pair for pairs in docs for pair in set(pairs.tolist()))
        [(_, run_counts, _)] = spill_runs(
            np.concatenate(docs), np.array(list(map(len, docs))), 0
        )
        partial_counts.append(run_counts)
    assert read_pair_counts(merge_pair_counts(partial_counts)).tolist() == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "spilling", [SpillConfig(), SpillConfig(text_bytes=100, radix_bits=2, fan_in=3)]
)
def test_edge_cases_match_reference_with_single_and_multi_pass_merges(spark, spilling):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 9, 40) for seed in range(20)),
        generate_text(99, 30_000),
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, "no id"), (None, None)]
    docs = with_clashing_columns(
        make_df(spark, rows), "spill", "position", "groups", "n_a"
    )
    aligned = align_corpus(docs, *files(), spilling=spilling)
    expected_documents, expected_pairs = reference_corpus_alignment(rows)
    assert bag(aligned.documents) == bag(expected_documents)
    assert bag(aligned.pairs) == bag(expected_pairs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "▁")]])
def test_tables_without_tokens(spark, rows):
    aligned = align_corpus(make_df(spark, rows), *files())
    assert bag(aligned.documents) == bag(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )
    assert aligned.pairs.collect() == []


def test_query_matches_reference(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    assert bag(aligned_tokenizations(spark, corpus_dir)) == bag(
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_corpus_alignment(rows)[0]
    )
