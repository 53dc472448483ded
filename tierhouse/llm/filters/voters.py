"""Cheap, noisy labelling functions (voters) for toxicity. Their accuracy is learned from data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.filters.terms import TermFinder

# Common abusive terms in English, German, French and Spanish.
LEXICONS = {
    "insults": """idiot* moron* imbecil* stupid* dumb dumbass cretin* fool fools loser losers jerk
        clown clowns dummkopf trottel depp abruti* crétin* imbécil* estúpid* tonto gilipollas""",
    "contempt": """scum* trash garbage filth filthy vermin worthless pathetic disgusting vile
        abschaum widerlich* ordure ordures minable* racaille escoria asqueros* patétic*""",
    "profanity": """fuck* shit shitty bullshit bitch* bastard* asshole* cunt* scheiß* arschloch*
        merde putain connard* salope* mierda puta cabrón joder""",
    "violence": "kill murder strangle stab lynch slaughter umbringen abstechen crève matarte",
}

# RE2 expressions for phrases and writing styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?an? (?:\w+ )?(?:idiot|moron|loser|joke)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|screw you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy|find) you|kill yourself|go die|drop dead)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"\b(?:[A-Z]{3,}[!,.]* ){4}",
    "exclaiming": r"[!?]{3}",
}

# Rates are occurrences per 100 words, smoothed by adding this many words to the text length.
_LENGTH_SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class LexiconVoter:
    """Votes toxic if a text's term matches reach both ``min_uses`` and ``min_rate``."""

    name: str
    terms: tuple[str, ...]
    min_uses: int = 1
    min_rate: float = 0.0

    @classmethod
    def recurring(cls, name: str, terms: Iterable[str]) -> LexiconVoter:
        """Create a voter that ignores a single match, or a few matches in a long text."""
        return cls(name, tuple(terms), min_uses=2, min_rate=0.5)


def lexicon_voters(lexicons: Mapping[str, str]) -> list[LexiconVoter]:
    """Build two voters per lexicon: one for any match and one for recurring matches."""
    return [
        voter
        for name, terms in lexicons.items()
        for voter in (
            LexiconVoter(name, tuple(terms.split())),
            LexiconVoter.recurring(f"recurring_{name}", terms.split()),
        )
    ]


class VoterEnsemble:
    """Lexicon and pattern voters, plus additional terms used only as features.

    Attributes:
        voter_names: Lexicon voter names, followed by pattern names.
        feature_names: Voter names, followed by all terms.
    """

    def __init__(
        self,
        lexicons: Sequence[LexiconVoter],
        patterns: Mapping[str, str],
        terms: Iterable[str] = (),
    ) -> None:
        self._lexicons = lexicons
        self._patterns = patterns
        self._finder = TermFinder(
            [*terms, *(term for voter in lexicons for term in voter.terms)]
        )
        self._listed = [np.isin(self._finder.terms, voter.terms) for voter in lexicons]
        self.voter_names = [*(voter.name for voter in lexicons), *patterns]
        self.feature_names = [*self.voter_names, *self._finder.terms]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-voter matrix: true for a toxic vote, false for an abstention."""
        text_idx, term_idx, word_counts = self._finder.find(texts)
        lexicon_votes = [
            (counts >= voter.min_uses)
            & (counts * _rate_per_occurrence(word_counts) >= voter.min_rate)
            for voter, counts in zip(
                self._lexicons, self._uses(text_idx, term_idx, len(texts)), strict=True
            )
        ]
        return np.transpose([*lexicon_votes, *self._pattern_votes(texts)])

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as ``(text index, feature index, value)`` arrays.

        The features are lexicon rates, pattern votes and term rates.
        """
        text_idx, term_idx, word_counts = self._finder.find(texts)
        unit_rates = _rate_per_occurrence(word_counts)
        lexicon_rates = [
            counts * unit_rates for counts in self._uses(text_idx, term_idx, len(texts))
        ]
        voter_features = np.array([*lexicon_rates, *self._pattern_votes(texts)])
        voter_idx, voter_text_idx = np.nonzero(voter_features)
        pair_keys, counts = np.unique(
            term_idx.astype(np.int64) * len(texts) + text_idx, return_counts=True
        )
        term_idx, text_idx = np.divmod(pair_keys, len(texts))
        return (
            np.append(voter_text_idx, text_idx),
            np.append(voter_idx, len(voter_features) + term_idx),
            np.append(
                voter_features[voter_idx, voter_text_idx], counts * unit_rates[text_idx]
            ),
        )

    def _uses(
        self, text_idx: np.ndarray, term_idx: np.ndarray, n_texts: int
    ) -> list[np.ndarray]:
        return [
            np.bincount(text_idx[in_lexicon[term_idx]], minlength=n_texts)
            for in_lexicon in self._listed
        ]

    def _pattern_votes(self, texts: pa.Array) -> list[np.ndarray]:
        matches = (
            pc.match_substring_regex(texts, pattern)
            for pattern in self._patterns.values()
        )
        return [match.to_numpy(zero_copy_only=False) for match in matches]


def _rate_per_occurrence(word_counts: np.ndarray) -> np.ndarray:
    return 100 / (word_counts + _LENGTH_SMOOTHING_WORDS)
