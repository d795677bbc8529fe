"""Cheap, noisy labeling functions that either label a text as toxic or abstain.

A *term* is a lowercase word, or a prefix of four to six letters followed by `*`, which matches any word with that
prefix. The built-in lists are English; `lexicons` learns additional terms in any language from labeled examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paygrain.llm import arrays

STEM_LENGTHS = (4, 5, 6)
BATCH_BYTES = 2**18
PASSAGE_WORDS = 300

# Common abusive English terms, by category.
INSULTS = tuple(
    "clown cretin dimwit dumb dumbass fool idiot* imbecile jerk loser losers moron* stupid twit".split()
)
CONTEMPT = tuple(
    "disgusting filth garbage parasites pathetic scum* subhuman trash vermin vile worthless".split()
)
PROFANITY = tuple(
    "arsehole asshole assholes bastard bastards bitch* bullshit dickhead fuck* shit* wanker".split()
)
ABUSE = INSULTS + CONTEMPT + PROFANITY

# RE2 phrase patterns, matched against lowercased text.
NAME_CALLING = rf"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:{'|'.join(ABUSE).replace('*', '[a-z]*')})\b"
THREATS = r"\b(?:kill yourself|go die|go to hell|hope you die|i hate you|i(?:'ll| will) (?:kill|hurt) you|shut up)\b"
MASKED_WORDS = r"\b(?:f[*@#]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|1d[i1][o0]t|id1[o0]t|idi0t|stup1d|m0r[o0]n)"


@dataclass(frozen=True)
class LabelingFunction:
    """Labels a text toxic if the terms or pattern match at least `min_hits` times and once per `per_words` words.

    The thresholds can be met by the whole text or by any sliding window of `PASSAGE_WORDS` words.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    per_words: int = 500


DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction("insults", INSULTS),
    LabelingFunction("contempt", CONTEMPT),
    LabelingFunction("profanity", PROFANITY),
    LabelingFunction("name_calling", pattern=NAME_CALLING, per_words=2000),
    LabelingFunction("threats", pattern=THREATS, per_words=2000),
    LabelingFunction("masked_words", pattern=MASKED_WORDS, per_words=2000),
)


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_lower(texts.fill_null(""))
        self._data, offsets = arrays.unpack(self.texts)
        self._starts, self._ends = arrays.find_true_runs(
            _is_word_byte(self._data), offsets
        )
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.text_of = arrays.parent_indices(self.counts)
        self.hashes = arrays.hash_spans(self._data, self._starts, self._ends)

    @cached_property
    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word index, term hash and end byte offset of every word and stem."""
        is_continuation_byte = np.append(self._data & 0xC0 == 0x80, False)
        word_indices = np.arange(len(self._starts))
        ends = self._starts
        terms = [(word_indices, self.hashes, self._ends)]
        for stem_length in range(1, max(STEM_LENGTHS) + 1):
            has_more = ends < self._ends[word_indices]
            word_indices = word_indices[has_more]
            ends = ends[has_more] + 1
            mid_char_indices = np.flatnonzero(is_continuation_byte[ends])
            while len(mid_char_indices):
                ends[mid_char_indices] += 1
                mid_char_indices = mid_char_indices[
                    is_continuation_byte[ends[mid_char_indices]]
                ]
            if stem_length in STEM_LENGTHS:
                terms.append(
                    (
                        word_indices,
                        ~arrays.hash_spans(
                            self._data, self._starts[word_indices], ends
                        ),
                        ends,
                    )
                )
        return tuple(map(np.concatenate, zip(*terms)))

    def spell(self, term: int) -> str:
        """Return the text of the term at the given index in `terms`."""
        word_indices, _, ends = self.terms
        return self._data[
            self._starts[word_indices[term]] : ends[term]
        ].tobytes().decode() + "*" * (term >= len(self.hashes))

    def matches(self, pattern: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of each match of an RE2 pattern."""
        # The texts are lowercased, so an uppercase letter is a safe match marker.
        marked_data, offsets = arrays.unpack(
            pc.replace_substring_regex(self.texts, pattern, r"X\0")
        )
        marker_offsets = np.flatnonzero(marked_data == ord("X"))
        starts = marker_offsets - np.arange(len(marker_offsets))
        return np.searchsorted(offsets, marker_offsets, "right") - 1, np.searchsorted(
            self._ends, starts, "right"
        )


class LabelingFunctionApplier:
    """Applies a set of labeling functions (LFs) to batches of tokenized texts."""

    def __init__(self, lfs: Sequence[LabelingFunction]):
        self.voters = tuple(lfs)
        terms = sorted({term for lf in lfs for term in lf.terms}, key=_term_hash)
        self._hashes = np.array([_term_hash(term) for term in terms], np.uint64)
        self._users = np.array(
            [[term in lf.terms for lf in lfs] for term in terms]
        ).reshape(-1, len(lfs))
        self._has_low_bits = np.zeros(2**16, bool)
        self._has_low_bits[self._hashes.astype(np.uint16)] = True

    def hits(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Count the matching words and phrases for each text and LF."""
        return self.tally(tokenized)[0]

    def tally(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the total hits and the maximum hits in any sliding window, for each text and LF."""
        word_indices, hashes, _ = tokenized.terms
        candidates = np.flatnonzero(self._has_low_bits.take(hashes.astype(np.uint16)))
        term_indices = np.searchsorted(self._hashes, hashes[candidates]) % max(
            1, len(self._hashes)
        )
        is_term = self._hashes[term_indices] == hashes[candidates]
        match_indices, lf_indices = np.nonzero(self._users[term_indices[is_term]])
        hit_positions, lf_indices = np.divmod(
            np.unique(
                word_indices[candidates[is_term]][match_indices] * len(self)
                + lf_indices
            ),
            len(self),
        )

        hits, max_window_hits = np.zeros(
            (2, len(tokenized.counts), len(self)), np.int64
        )
        for lf_index, lf in enumerate(self.voters):
            positions = hit_positions[lf_indices == lf_index]
            text_indices = tokenized.text_of[positions]
            if lf.pattern:
                text_indices, positions = np.hstack(
                    [(text_indices, positions), tokenized.matches(lf.pattern)]
                )
            np.add.at(hits[:, lf_index], text_indices, 1)
            # Separate texts by one window length so that no window spans two texts.
            positions = np.sort(positions + text_indices * PASSAGE_WORDS)
            window_hits = np.searchsorted(
                positions, positions + PASSAGE_WORDS
            ) - np.arange(len(positions))
            np.maximum.at(
                max_window_hits[:, lf_index], np.sort(text_indices), window_hits
            )
        return hits, max_window_hits

    def votes(
        self, hits: np.ndarray, max_window_hits: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean (text, LF) matrix of toxic labels, given the counts from `tally`."""
        min_hits, per_words = np.array(
            [(lf.min_hits, lf.per_words) for lf in self.voters]
        ).T
        is_toxic_overall = (hits >= min_hits) & (
            hits * per_words >= word_counts[:, None]
        )
        return is_toxic_overall | (
            (max_window_hits >= min_hits)
            & (max_window_hits * per_words >= PASSAGE_WORDS)
        )

    def __len__(self) -> int:
        return len(self.voters)


def _term_hash(term: str) -> np.uint64:
    data = np.frombuffer(term.removesuffix("*").encode(), np.uint8)
    (base_hash,) = arrays.hash_spans(data, np.array([0]), np.array([len(data)]))
    return ~base_hash if term.endswith("*") else base_hash


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag word bytes, excluding non-alphanumeric ASCII, U+0080-U+00BF and U+2000-U+2FFF (nearly all symbols)."""
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word
