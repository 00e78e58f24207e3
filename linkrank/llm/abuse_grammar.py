"""A grammar for abusive clauses, composed from five weighted finite-state transducers.

A lexicon maps words to symbols. The insult and threat transducers tag offences, the negation
transducer clears negated tags, and the target and reported-speech transducers weight the rest. The
weight of a clause is the product of the weights along its path: 1 for a plain insult, higher if it
targets a person, lower if it is only quoted. The lexicon also matches obfuscated spellings of its
built-in offensive words, such as leetspeak or repeated letters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import (
    from_byte_buffers,
    segment_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
    to_byte_buffers,
)
from linkrank.llm.logistic import SparseRows
from linkrank.llm.transducers import Arc, Transducer
from linkrank.llm.words import TokenizedTexts, normalize_unicode

NUM_SYMBOLS = 13
(
    WORD,
    PAUSE,
    UNQUOTE,
    END,
    INSULT,
    VIOLENCE,
    INTENSIFIER,
    INTENT,
    TARGET,
    NEGATOR,
    REPORTER,
    ABUSE,
    MENACE,
) = range(NUM_SYMBOLS)

# Words for each symbol in English, German, French and Spanish. The tokenizer splits on apostrophes,
# so "ll" and "t" match the contractions of "will" and "not".
WORD_LISTS = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser
        losers moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager
        abruti connard crétin imbécile ordure salaud
        cabrón estúpido gilipollas idiota imbécil pendejo""",
    VIOLENCE: """
        behead hang hurt kill lynch murder punch rape shoot stab strangle torture
        erschieße töte tuer égorger matar""",
    INTENSIFIER: "absolute bloody complete fucking total utter verdammter sale maldito puto",
    INTENT: "go going gonna ll shall should wanna want will ich vais voy",
    TARGET: "you your yourself yourselves dich euch toi vous eres usted",
    NEGATOR: "never no nobody not t kein keine nicht niemals jamais pas nunca",
    REPORTER: """
        called claimed posted quoted said says shouted tweeted wrote yelled
        nannte sagte schrieb déclaré écrit dijo escribió""",
}

STEM_LENGTH = 5
"""Prefix length of a stem term. For example, ``idiot*`` matches all longer words with that prefix."""

_INTENSIFIED, _AIMED, _REPORTED = 1.5, 2.5, 0.2

# Patterns for non-ASCII quotation marks, sentence terminators and commas, keyed by ASCII equivalent.
_UNICODE_PUNCTUATION = {'"': "[“”„«»「」]", ".": "[…。！？；]", ",": "[、，：]"}

# Maps digits to the letters they resemble.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")


def _insult_transition(state: str, symbol: int) -> Arc:
    """Tag insults. The first one that directly follows an intensifier raises the clause weight."""
    if symbol == END:
        return "plain", END, 1.0
    output = ABUSE if symbol == INSULT else symbol
    if state == "primed" and symbol == INSULT:
        return "intensified", output, _INTENSIFIED
    if state == "intensified":
        return state, output, 1.0
    return "primed" if symbol == INTENSIFIER else "plain", output, 1.0


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Tag a violent verb that starts its clause or follows an intent word within three words."""
    output = MENACE if symbol == VIOLENCE and reach else symbol
    return {END: 1, UNQUOTE: 1, INTENT: 3}.get(symbol, max(reach - 1, 0)), output, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Clear offence tags within three words after a negator, unless a comma intervenes."""
    output = WORD if symbol in (ABUSE, MENACE) and reach else symbol
    return (
        {END: 0, PAUSE: 0, UNQUOTE: 0, NEGATOR: 3}.get(symbol, max(reach - 1, 0)),
        output,
        1.0,
    )


def _target_transition(state: tuple[int, int, str], symbol: int) -> Arc:
    """Raise the clause weight if an offence is near a target. Untargeted threats alone score 0."""
    target_reach, offence_reach, status = state
    if symbol == END:
        return (
            (0, 0, "nothing"),
            END,
            {"nothing": 0.0, "abuse": 1.0, "aimed": _AIMED}[status],
        )
    is_offence = symbol in (ABUSE, MENACE)
    is_target = symbol == TARGET
    if (
        status == "aimed"
        or (is_offence and target_reach)
        or (is_target and offence_reach)
    ):
        return (0, 0, "aimed"), symbol, 1.0
    target_reach = 4 if is_target else max(target_reach - 1, 0)
    offence_reach = 3 if is_offence else max(offence_reach - 1, 0)
    return (
        (target_reach, offence_reach, "abuse" if symbol == ABUSE else status),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: tuple[str, int], symbol: int) -> Arc:
    """Lower the clause weight if its offence is attributed to another speaker.

    This requires a reporting verb before the first offence, or within four words after a quotation
    that contains one. An offence after the quotation is attributed to the author and restores the
    full weight.
    """
    attribution, reach = state
    if symbol == END:
        return ("own", 0), END, 1.0
    if symbol in (ABUSE, MENACE):
        if attribution in ("introduced", "quoted"):
            return (
                ("quoted", 0),
                symbol,
                _REPORTED if attribution == "introduced" else 1.0,
            )
        return (
            ("offended", 0),
            symbol,
            1 / _REPORTED if attribution == "excused" else 1.0,
        )
    if symbol == UNQUOTE:
        next_states = {
            "offended": ("offended", 4),
            "introduced": ("own", 0),
            "quoted": ("excused", 0),
        }
        return next_states.get(attribution, state), symbol, 1.0
    if symbol == REPORTER and reach:
        return ("excused", 0), symbol, _REPORTED
    if symbol == REPORTER and attribution == "own":
        return ("introduced", 0), symbol, 1.0
    return (attribution, max(reach - 1, 0)), symbol, 1.0


def build_clause_transducer() -> Transducer:
    """Compose the five transducers. The result resets to its start state after each clause."""
    rules = [
        ("plain", _insult_transition),
        (1, _threat_transition),
        (0, _negation_transition),
        ((0, 0, "nothing"), _target_transition),
        (("own", 0), _reported_speech_transition),
    ]
    return reduce(
        Transducer.compose, (Transducer.from_rule(*rule, NUM_SYMBOLS) for rule in rules)
    )


def tokenize_for_clauses(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words after normalizing Unicode punctuation to ASCII."""
    for replacement, pattern in _UNICODE_PUNCTUATION.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return TokenizedTexts(normalize_unicode(texts))


def _normalize_obfuscated_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Decode leetspeak and collapse repeated letters. Return the words and an obfuscation mask."""
    data, offsets = to_byte_buffers(words)
    letters = np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    is_repeat = (letters == np.roll(letters, 1)) & (letters < 0x80)
    is_repeat[offsets[:-1]] = False
    normalized = from_byte_buffers(
        letters[~is_repeat], lengths_to_offsets(~is_repeat)[offsets], pa.large_string()
    )
    return (
        normalized,
        segment_sums((letters != data) | (is_repeat & np.roll(is_repeat, 1)), offsets)
        > 0,
    )


def get_stems(words: pa.Array) -> pa.Array:
    """Return the stem term of each word, or null if it has at most ``STEM_LENGTH`` characters."""
    stems = pc.utf8_replace_slice(words, STEM_LENGTH, 2**31, "*")
    return pc.if_else(pc.greater(pc.utf8_length(words), STEM_LENGTH), stems, None)


@dataclass(frozen=True)
class OffensiveClauses:
    """Clauses containing an offensive word, with their text indices, word ranges and term weights."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offences: SparseRows


class AbuseGrammar:
    """The composed transducer and its lexicon, built from ``WORD_LISTS`` and ``extra_insults``."""

    def __init__(self, extra_insults: Sequence[str] = ()) -> None:
        lexicon = {
            word: symbol
            for symbol, words in WORD_LISTS.items()
            for word in words.split()
        }
        builtin_terms = pa.array(list(lexicon))
        self.listed = len(lexicon)
        lexicon |= {term: INSULT for term in extra_insults if term not in lexicon}
        self.terms = pa.array(list(lexicon))
        self._symbols = np.array([*lexicon.values(), WORD], np.int8)
        self._transducer = build_clause_transducer()
        is_offence = np.isin(self._symbols[: self.listed], (INSULT, VIOLENCE))
        self._offence_skeletons = pc.if_else(
            is_offence, _normalize_obfuscated_words(builtin_terms)[0], None
        )

    def _whole_terms(self, words: pa.Array) -> np.ndarray:
        """Return each word's term index by exact or deobfuscated match, or -1 if there is none."""
        exact_ids, (normalized, is_obfuscated) = lookup_indices(
            words, self.terms
        ), _normalize_obfuscated_words(words)
        normalized_ids = lookup_indices(normalized, self._offence_skeletons)
        return np.where(is_obfuscated & (exact_ids < 0), normalized_ids, exact_ids)

    def match(self, words: TokenizedTexts) -> OffensiveClauses:
        """Run the transducer over each clause of ``words`` that has an insult or a violent verb."""
        word_term_ids = self._whole_terms(words.distinct)
        stem_term_ids = lookup_indices(get_stems(words.distinct), self.terms)
        symbols = self._symbols[
            np.where(word_term_ids >= 0, word_term_ids, stem_term_ids)
        ][words.codes]
        punctuation = _classify_punctuation(words)
        clause_offsets = np.append(0, np.flatnonzero(punctuation == END) + 1)
        candidate_positions = np.flatnonzero(
            (symbols == INSULT) | (symbols == VIOLENCE)
        )
        stop_indices = np.unique(
            np.searchsorted(clause_offsets, candidate_positions, "right")
        )
        starts = clause_offsets[stop_indices - 1]
        stops = clause_offsets[stop_indices]

        positions = concat_ranges(starts, stops - starts)
        clause_indices = offsets_to_parent_indices(lengths_to_offsets(stops - starts))
        is_offence, word_weights = self._transduce(
            symbols[positions], punctuation[positions]
        )
        clause_weights = np.ones(len(starts))
        np.multiply.at(clause_weights, clause_indices, word_weights)

        codes = words.codes[positions[is_offence]]
        term_ids = np.column_stack((word_term_ids[codes], stem_term_ids[codes])).ravel()
        rows = np.repeat(clause_indices[is_offence], 2)[term_ids >= 0]
        offences = SparseRows(
            len(starts), rows, term_ids[term_ids >= 0], clause_weights[rows]
        )
        return OffensiveClauses(
            np.searchsorted(words.offsets, starts, "right") - 1, starts, stops, offences
        )

    def _transduce(
        self, symbols: np.ndarray, punctuation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offence flag and its weight, including any trailing punctuation."""
        tape = np.column_stack((symbols, punctuation))
        is_input = np.column_stack(
            (np.ones(len(punctuation), bool), punctuation != WORD)
        )
        weights = np.ones(tape.shape)
        tape[is_input], weights[is_input] = self._transducer.run(tape[is_input])
        return np.isin(tape[:, 0], (ABUSE, MENACE)), weights.prod(axis=1)


def _classify_punctuation(words: TokenizedTexts) -> np.ndarray:
    """Classify the punctuation after each word as ``END``, ``PAUSE``, ``UNQUOTE`` or ``WORD`` (none).

    ``UNQUOTE`` is a quotation mark that closes direct speech where the sentence may continue.
    """
    quotes = words.find(b'"')
    is_closing = np.isin(words.data[quotes - 1], list(b",!?")) | (
        words.data[quotes + 1] == ord(",")
    )
    punctuation = np.full(len(words.codes) + 1, WORD, np.int8)
    punctuation[np.searchsorted(words.starts, words.find(b",:"))] = PAUSE
    punctuation[np.searchsorted(words.starts, words.find(b"!?"))] = END
    punctuation[np.searchsorted(words.starts, quotes[is_closing])] = UNQUOTE
    punctuation[np.searchsorted(words.starts, words.find(b".;\n"))] = END
    return punctuation[1:]
