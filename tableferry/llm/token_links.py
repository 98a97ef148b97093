"""Align two tokenizations of a batch of texts by token byte offsets."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_byte_buffer,
    from_byte_buffer,
)
from tableferry.llm.vocabularies import Vocabulary

# An ID pair is packed into one integer with A in the high bits, so sorted pairs are grouped by A.
ID_BITS = 21
WORDS_PER_PHRASE = 32
PHRASES_PER_CALL = 256
SPACE = 0x20
# In UTF-8, all non-ASCII whitespace begins with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Aligned:
    """Token alignments for a batch of texts.

    ``groups`` and each array in ``counts`` (``n_a``, ``n_b``, ``n_groups``, ``n_links``) have one
    entry per text. ``pairs`` has one packed token ID pair per link.
    """

    counts: dict[str, np.ndarray]
    groups: pa.Array
    pairs: np.ndarray

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> "Aligned":
        """Concatenate the alignments at ``indices`` into longer texts delimited by ``offsets``."""
        n_links = self.counts["n_links"]
        return Aligned(
            {
                name: np.diff(lengths_to_offsets(count[indices])[offsets])
                for name, count in self.counts.items()
            },
            _join(self.groups.take(indices), offsets, ";"),
            self.pairs[
                expand_ranges(lengths_to_offsets(n_links)[indices], n_links[indices])
            ],
        )


class Aligner:
    """Encodes and aligns each distinct word in a batch once, then reassembles the texts.

    This is equivalent to encoding whole texts as long as no token spans a word boundary. If either
    vocabulary has a token that could, texts are not split into words.
    """

    def __init__(self, vocab_a: Vocabulary, vocab_b: Vocabulary):
        self._sides = vocab_a, vocab_b
        self._spellings = [
            pa.array(vocab.token_bytes, pa.large_binary()) for vocab in self._sides
        ]
        if max(map(len, self._spellings)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} tokens")
        padded_tokens = b"".join(
            b"\n%bx" % token for vocab in self._sides for token in vocab.token_bytes
        )
        self._cuts_words = not len(_word_starts(np.frombuffer(padded_tokens, np.uint8)))

    def align(self, texts: pa.Array) -> Aligned:
        """Align texts given as byte strings that are either empty or start with a space.

        A text that does not round-trip through both tokenizers gets no tokens.
        """
        words, n_words = self._words(texts)
        aligned, positions = self._align_words(words.dictionary)
        word_indices = positions[words.indices.to_numpy()]
        text_indices = np.repeat(np.arange(len(texts)), n_words)
        n_words[text_indices[word_indices < 0]] = 0
        return aligned.joined(
            word_indices[n_words[text_indices] > 0], lengths_to_offsets(n_words)
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return _word_starts(data if self._cuts_words else data[:0])

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, each with its leading space, and the word count per text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._cuts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, word_offsets).dictionary_encode(), np.diff(
            np.searchsorted(word_offsets, offsets)
        )

    def _align_words(self, words: pa.Array) -> tuple[Aligned, np.ndarray]:
        """Return the alignment of the words that round-trip, and each word's index in it or -1.

        Words are batched into phrases to reduce tokenizer overhead. Only when a phrase fails to
        round-trip are its words encoded individually, to isolate the ones that fail.
        """
        data, offsets = to_byte_buffer(words)
        is_boundary = ~np.isin(offsets, self._cuts(data))
        is_boundary[::WORDS_PER_PHRASE] = True
        phrase_ids, is_valid = self._spelled(
            from_byte_buffer(data, offsets[is_boundary])
        )
        is_valid = np.repeat(is_valid, np.diff(np.flatnonzero(is_boundary)))
        retry_indices = np.flatnonzero(~is_valid)
        word_ids, is_valid_on_retry = self._spelled(words.take(retry_indices))

        valid_indices = np.append(
            np.flatnonzero(is_valid), retry_indices[is_valid_on_retry]
        )
        positions = np.full(len(words), -1)
        positions[valid_indices] = np.arange(len(valid_indices))
        ids_a, ids_b = map(np.append, phrase_ids, word_ids)
        ends_a, ends_b = (
            np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
            for token_bytes, ids in zip(self._spellings, (ids_a, ids_b))
        )
        return (
            _align(
                ids_a,
                ends_a,
                ids_b,
                ends_b,
                lengths_to_offsets(np.diff(offsets)[valid_indices]),
            ),
            positions,
        )

    def _spelled(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each tokenizer's IDs for texts that round-trip in both, and a validity mask."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encoded = [_encode(vocab, strings) for vocab in self._sides]
        is_valid = np.ones(len(texts), bool)
        for token_bytes, (ids, n_tokens) in zip(self._spellings, encoded):
            decoded = _join(token_bytes.take(ids), lengths_to_offsets(n_tokens), "")
            is_valid &= pc.equal(decoded, texts).to_numpy(zero_copy_only=False)
        return [
            ids[np.repeat(is_valid, n_tokens)] for ids, n_tokens in encoded
        ], is_valid


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of single spaces followed by a character that cannot be whitespace."""
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    before, after = data[spaces - 1], data[spaces + 1]
    return spaces[
        (before > SPACE) & (after > SPACE) & ~np.isin(after, UNICODE_SPACE_LEAD_BYTES)
    ]


def _encode(vocab: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs of all texts and the token count per text."""
    batches = (
        texts[start : start + PHRASES_PER_CALL]
        for start in range(0, len(texts), PHRASES_PER_CALL)
    )
    id_lists = list(chain.from_iterable(map(vocab.encode, batches)))
    return np.fromiter(chain.from_iterable(id_lists), np.int64), np.fromiter(
        map(len, id_lists), np.int64
    )


def _align(
    ids_a: np.ndarray,
    ends_a: np.ndarray,
    ids_b: np.ndarray,
    ends_b: np.ndarray,
    offsets: np.ndarray,
) -> Aligned:
    """Align two token sequences over the same bytes, with texts delimited by ``offsets``.

    A link ends at a token boundary in either sequence. A group ends at a boundary shared by both.
    """
    link_ends, end_counts = np.unique(
        np.concatenate([ends_a, ends_b]), return_counts=True
    )
    group_ends = link_ends[end_counts == 2]

    def get_link_ids(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ids[np.searchsorted(ends, link_ends)]

    def format_groups(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        group_offsets = np.searchsorted(ends, np.append(0, group_ends), "right")
        return _join(pa.array(ids).cast(pa.large_string()), group_offsets, ",")

    separator = pa.scalar("|", pa.large_string())
    groups = pc.binary_join_element_wise(
        format_groups(ids_a, ends_a), format_groups(ids_b, ends_b), separator
    )
    all_ends = {
        "n_a": ends_a,
        "n_b": ends_b,
        "n_groups": group_ends,
        "n_links": link_ends,
    }
    counts = {
        name: np.diff(ends.searchsorted(offsets, "right"))
        for name, ends in all_ends.items()
    }
    pairs = get_link_ids(ids_a, ends_a) << ID_BITS | get_link_ids(ids_b, ends_b)
    return Aligned(
        counts, _join(groups, lengths_to_offsets(counts["n_groups"]), ";"), pairs
    )


def _join(values: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(lists, pa.scalar(separator, values.type))
