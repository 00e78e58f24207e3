"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

The functions overlap, so accuracy can be estimated from agreement without ground truth (Dawid and
Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979).
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkrank.llm.arrays import segment_sums
from linkrank.llm.words import TokenizedTexts

BAD, ABSTAIN, GOOD = -1, 0, 1

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pour que qui sur un une
    al con del el las los no para por se su una y""".split()


@dataclass(frozen=True)
class LabelingFunction:
    """Detects one ``defect`` by thresholding a per-text metric, ``measure``.

    Votes ``GOOD`` at or beyond the ``good`` threshold, and ``BAD`` at or beyond the ``bad`` one.
    Abstains between the thresholds, and on texts with fewer than ``least_words`` words.
    """

    defect: str
    measure: Callable[[TokenizedTexts], np.ndarray]
    good: float
    bad: float
    least_words: int = 4

    def vote(self, words: TokenizedTexts) -> np.ndarray:
        """Return the vote for each text."""
        defect_score = (self.measure(words) - self.good) / (self.bad - self.good)
        conditions = [
            words.counts < self.least_words,
            defect_score <= 0,
            defect_score >= 1,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN).astype(np.int8)


def is_uppercase(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in the range A-Z."""
    return (characters >= ord("A")) & (characters <= ord("Z"))


def get_gap_widths(words: TokenizedTexts) -> np.ndarray:
    """Return the number of bytes between each word and the next word or the end of its text."""
    next_starts = np.roll(words.starts, -1)
    has_words = words.counts > 0
    next_starts[words.offsets[1:][has_words] - 1] = words.byte_offsets[1:][has_words]
    return next_starts - words.ends


def find_repeated_words(words: TokenizedTexts, distance: int) -> np.ndarray:
    """Return a mask of the words equal to the word ``distance`` positions earlier in their text."""
    is_repeat = words.codes == np.roll(words.codes, distance)
    leading_indices = (words.offsets[:-1, None] + np.arange(distance)).ravel()
    is_repeat[leading_indices[leading_indices < len(is_repeat)]] = False
    return is_repeat


def _mean_per_text(words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    return segment_sums(values, words.offsets) / np.maximum(words.counts, 1)


def _char_count_per_word(words: TokenizedTexts, characters: bytes) -> np.ndarray:
    char_counts = np.diff(np.searchsorted(words.find(characters), words.byte_offsets))
    return char_counts / np.maximum(words.counts, 1)


def symbols_per_word(words: TokenizedTexts) -> np.ndarray:
    """Return the number of markup characters, decorative symbols and exclamation marks per word."""
    return _char_count_per_word(words, b"!#$%&*<=>\\^`{|}~")


def letter_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of bytes that belong to words."""
    return segment_sums(words.ends - words.starts, words.offsets) / np.diff(
        words.byte_offsets
    )


def wide_gap_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words followed by a gap wider than a punctuation mark and a space."""
    return _mean_per_text(words, get_gap_widths(words) > 2)


def capitals_per_word(words: TokenizedTexts) -> np.ndarray:
    """Return the number of uppercase ASCII letters per word."""
    return _char_count_per_word(words, string.ascii_uppercase.encode())


def shouted_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that end in an uppercase ASCII letter."""
    return _mean_per_text(words, is_uppercase(words.data[words.ends - 1]))


def stutter_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that repeat the previous word."""
    return _mean_per_text(words, find_repeated_words(words, 1))


def loop_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that repeat a word two to five positions earlier."""
    return _mean_per_text(
        words,
        np.any(
            [find_repeated_words(words, distance) for distance in range(2, 6)], axis=0
        ),
    )


def stop_word_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of stop words, which is low in keyword lists."""
    return _mean_per_text(words, words.numbered_by(pa.array(_STOP_WORDS)) >= 0)


def short_word_share(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words of up to four bytes, which are common in most languages' prose."""
    return _mean_per_text(words, words.ends - words.starts <= 4)


def sentences_per_word(words: TokenizedTexts) -> np.ndarray:
    """Return the number of sentence-ending punctuation marks per word."""
    return _char_count_per_word(words, b".?!")


LABELING_FUNCTIONS = (
    LabelingFunction("decoration", symbols_per_word, good=0.1, bad=0.3),
    LabelingFunction("decoration", letter_share, good=0.75, bad=0.66, least_words=12),
    LabelingFunction("decoration", wide_gap_share, good=0.1, bad=0.3),
    LabelingFunction("shouting", capitals_per_word, good=0.5, bad=1.5, least_words=12),
    LabelingFunction("shouting", shouted_share, good=0.1, bad=0.35),
    LabelingFunction("repetition", stutter_share, good=0.1, bad=0.3, least_words=8),
    LabelingFunction("repetition", loop_share, good=0.15, bad=0.35, least_words=8),
    LabelingFunction("word list", stop_word_share, good=0.2, bad=0.1, least_words=40),
    LabelingFunction("word list", short_word_share, good=0.3, bad=0.15, least_words=30),
    LabelingFunction(
        "word list", sentences_per_word, good=0.03, bad=0.005, least_words=80
    ),
)


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], words: TokenizedTexts
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    return np.column_stack([lf.vote(words) for lf in labeling_functions])


# Priors: the fraction of good texts, the prior strength as a document pseudo-count, and how often a
# labeling function votes BAD on good texts, on its target defect and on other defects.
_GOOD_SHARE, _PRIOR_DOCUMENTS = 0.8, 10
_OBJECTS_TO_GOOD = 0.01
_OBJECTS_TO_OWN = 0.9
_OBJECTS_TO_OTHER = 0.15


@dataclass(frozen=True)
class LabelModel:
    """A mixture model with one class for good texts (class 0) and one class per defect.

    With a single class for all low-quality texts, the labeling functions for the most common defect
    would outvote the others, which would then appear inaccurate.

    Attributes:
        shares: The fraction of texts in each class.
        objections: The fraction of non-abstaining votes that are ``BAD``, per class and labeling
            function. This is the function's error rate on good texts and its accuracy on the rest.
    """

    shares: np.ndarray
    objections: np.ndarray

    @classmethod
    def assumed(cls, labeling_functions: Sequence[LabelingFunction]) -> "LabelModel":
        """Return the prior model, with the defect classes in alphabetical order."""
        target_defects = np.array([lf.defect for lf in labeling_functions])
        defects = np.unique(target_defects)
        bad_vote_rates = np.where(
            defects[:, None] == target_defects, _OBJECTS_TO_OWN, _OBJECTS_TO_OTHER
        )
        class_priors = np.append(
            _GOOD_SHARE, np.full(len(defects), (1 - _GOOD_SHARE) / len(defects))
        )
        return cls(
            class_priors,
            np.vstack((np.full(len(target_defects), _OBJECTS_TO_GOOD), bad_vote_rates)),
        )

    def fit(
        self, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct rows of ``votes``, weighted by ``counts``."""
        model = self
        for _ in range(max_iterations):
            expected_counts = (model._classes(votes) * counts[:, None]).T
            class_sizes = expected_counts.sum(axis=1) + _PRIOR_DOCUMENTS * self.shares
            bad_votes = (
                expected_counts @ (votes == BAD) + _PRIOR_DOCUMENTS * self.objections
            )
            total_votes = expected_counts @ (votes != ABSTAIN) + _PRIOR_DOCUMENTS
            previous = model
            model = LabelModel(class_sizes / class_sizes.sum(), bad_votes / total_votes)
            if np.allclose(previous.objections, model.objections, rtol=1e-6, atol=0):
                break
        return model

    def _classes(self, votes: np.ndarray) -> np.ndarray:
        log_joint = np.log(self.shares) + (votes == BAD) @ np.log(self.objections.T)
        log_joint += (votes == GOOD) @ np.log1p(-self.objections.T)
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        return self._classes(votes)[:, 0]
