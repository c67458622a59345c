"""Cheap, noisy labeling functions for toxicity, based on lexicons and regular expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furlong.llm.arrays import Tokens, tokenize_normalized

# Abusive words, grouped by category and language.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid imbecile cretin dimwit halfwit "
    "dumbass braindead",
    "contempt": "loser losers pathetic worthless useless clown clowns buffoon lowlife coward "
    "creep freak jerk",
    "disgust": "disgusting repulsive revolting vile filthy filth scum scumbag trash garbage",
    "dehumanising": "vermin parasite parasites subhuman cockroaches savages degenerate degenerates",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch dickhead",
    "german": "arschloch vollidiot abschaum dummkopf trottel drecksau mistkerl versager",
    "french": "connard connasse abruti crétin ordure salaud salope imbécile",
    "spanish": "idiota imbécil estúpido estúpida gilipollas pendejo cabrón escoria",
}

# Regexes for personal attacks and abusive writing style, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)",
    "threat": r"(?i)\bi(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you\b",
    "ill_wish": r"(?i)\b(?:kill yourself|drop dead|go to hell|hope you die)\b",
    "silencing": r"(?i)\b(?:shut (?:up|your mouth)|nobody (?:likes|wants|asked) you|get lost)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!]+t|b[*#@!]+tch|a[*#$]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}[ ,.]+){3}[A-Z]{3,}!",
}

# A lexicon votes toxic if a text has at least one hit per this many words.
WORDS_PER_LEXICON_HIT = 1000

PREFILTER_SIZE = 1 << 18


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes that :func:`tokenize_normalized` produces for ``words``."""
    return np.unique(tokenize_normalized(pa.array(list(words), pa.string())).hashes)


def find_terms(tokens: Tokens, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each term occurrence. ``terms`` must be sorted."""
    prefilter = np.zeros(PREFILTER_SIZE, bool)
    prefilter[terms.view(np.int64) & (PREFILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(
        prefilter[tokens.hashes.view(np.int64) & (PREFILTER_SIZE - 1)]
    )
    term_indices = np.minimum(
        terms.searchsorted(tokens.hashes[candidates]), len(terms) - 1
    )
    is_term = terms[term_indices] == tokens.hashes[candidates]
    return tokens.rows[candidates[is_term]], term_indices[is_term]


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons (sorted word hashes) and regex patterns. Each votes toxic or abstains."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> LabelingFunctions:
        """Build labeling functions from space-separated word lists and regular expressions."""
        return cls(
            {name: hash_words([words]) for name, words in lexicons.items()}, patterns
        )

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> np.ndarray:
        """Sorted, distinct word hashes across all lexicons."""
        return np.unique(
            np.concatenate([np.empty(0, np.uint64), *self.lexicons.values()])
        )

    def vote(self, texts: pa.Array, tokens: Tokens) -> np.ndarray:
        """Return a boolean matrix with one row per text, true where a labeling function votes toxic.

        ``tokens`` must be the output of :func:`tokenize_normalized` for ``texts``.
        """
        terms = self.terms
        rows, term_indices = find_terms(tokens, terms)
        votes = []
        for lexicon in self.lexicons.values():
            hits = np.bincount(
                rows[np.isin(terms, lexicon)[term_indices]], minlength=len(texts)
            )
            votes.append((hits > 0) & (hits * WORDS_PER_LEXICON_HIT >= tokens.counts))
        return np.column_stack([*votes, *self.pattern_votes(texts)])

    def pattern_votes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a boolean mask of matching texts for each regex pattern."""
        return [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self.patterns.values()
        ]
