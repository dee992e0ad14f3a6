"""Labeling functions (lexicons and regex patterns) that vote on whether a text is toxic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclespark.llm.arrays import ALPHANUMERIC_TRANSLATION, TokenizedTexts, split_words
from cyclespark.llm.linear import SparseMatrix

# Votes are aggregated by distinct combination, so this limit bounds the label model's input size.
MAX_LABELING_FUNCTIONS = 20
# Added to the word count in every rate, so one match in a short text does not give an extreme rate.
SMOOTHING_WORDS = 20
# A word also counts towards its prefix stems, such as "idiot*", which generalise to unseen forms.
STEM_LENGTHS = (3, 4, 5, 6)


@dataclass(frozen=True)
class Lexicon:
    """Fires if its lowercase words and stems make up more than ``min_rate`` of a text's words."""

    name: str
    words: tuple[str, ...]
    min_rate: float = 0.001


@dataclass(frozen=True)
class Pattern:
    """Fires if a case-insensitive regular expression (RE2 syntax) matches."""

    name: str
    regex: str


def _make_lexicon(name: str, words: str) -> Lexicon:
    return Lexicon(name, tuple(words.split()))


# Common abusive terms in four languages. Slurs are omitted; deployments can add their own.
LEXICONS = (
    _make_lexicon(
        "name_calling",
        "idiot idiots moron morons imbecile cretin loser losers clown clowns jerk dimwit halfwit"
        " nitwit dumbass buffoon",
    ),
    _make_lexicon(
        "contempt",
        "stupid dumb idiotic moronic brainless pathetic worthless useless disgusting repulsive"
        " despicable vile",
    ),
    _make_lexicon(
        "dehumanising",
        "scum scumbag trash garbage filth vermin subhuman parasite lowlife",
    ),
    _make_lexicon(
        "profanity",
        "fuck fucking fucker motherfucker shit shitty bullshit asshole bitch bastard dickhead",
    ),
    _make_lexicon(
        "german",
        "arschloch vollidiot dummkopf trottel abschaum wichser scheiße mistkerl drecksau",
    ),
    _make_lexicon(
        "french",
        "connard connasse salaud salope abruti crétin imbécile ordure merde enfoiré",
    ),
    _make_lexicon(
        "spanish",
        "idiota estúpido estúpida imbécil gilipollas pendejo cabrón mierda escoria",
    ),
)
PATTERNS = (
    Pattern(
        "direct_insult",
        r"\byou(?: are|'re| r)? (?:such |so |just )?(?:an? )?(?:\w+ )?"
        r"(?:idiot|moron|loser|fool|disgrace|stupid|pathetic|worthless|ugly)\b",
    ),
    Pattern(
        "threat",
        r"\b(?:i|we)(?:'ll| will|'m gonna) (?:kill|hurt|beat|destroy|stab) you\b",
    ),
    Pattern(
        "death_wish",
        r"\b(?:kill yourself|drop dead|go die|hope you die|deserves? to die)\b",
    ),
    Pattern(
        "dismissal",
        r"\b(?:shut up|go to hell|piss off|screw you|nobody (?:likes|wants) you)\b",
    ),
    Pattern(
        "masked_profanity",
        r"\b(?:f[*#@]+c?k|sh[*#1]t|b[*#1]tch|a[$*]{2}hole|id[1!]ot|m0r[o0]n)",
    ),
)


def word_forms(vocabulary: pa.Array) -> pa.Array:
    """Return the lowercased words, then their stems of each length (null if the word is too short)."""
    words = pc.utf8_lower(vocabulary).cast(pa.string())
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_replace_slice(words, n, 2**31, "*"), None
        )
        for n in STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def count_forms(
    tokenized: TokenizedTexts, form_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count word forms per text as (rows, form ids, counts), skipping forms whose id is null."""
    form_ids = form_ids.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    has_form_id = (form_ids >= 0).any(axis=0)[tokenized.codes]
    form_ids = form_ids[:, tokenized.codes[has_form_id]]
    packed_keys, counts = np.unique(
        (tokenized.rows[has_form_id] << 32 | form_ids)[form_ids >= 0],
        return_counts=True,
    )
    return packed_keys >> 32, packed_keys & 2**32 - 1, counts


class LabelingFunctionSet:
    """Computes votes and features for batches of texts from labeling functions and extra words."""

    def __init__(
        self,
        lexicons: Sequence[Lexicon],
        patterns: Sequence[Pattern],
        extra_words: Sequence[str] = (),
    ) -> None:
        self.lexicons = tuple(lexicons)
        self.patterns = tuple(patterns)
        self.names = [lf.name for lf in (*lexicons, *patterns)]
        if not 0 < len(self.names) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined lexicons included"
            )
        self.words = sorted(
            {*extra_words, *(word for lexicon in lexicons for word in lexicon.words)}
        )
        self.membership = [
            np.isin(self.words, lexicon.words).astype(float) for lexicon in lexicons
        ]
        self.n_features = len(self.names) + len(self.words)

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text of the labeling functions that fire."""
        min_rates = [lexicon.min_rate for lexicon in self.lexicons] + [0] * len(
            self.patterns
        )
        return (self._rates(texts)[0] > min_rates) @ (1 << np.arange(len(self.names)))

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a 0/1 matrix with one column per labeling function."""
        return (votes[:, None] >> np.arange(len(self.names)) & 1).astype(np.uint8)

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Return log-scaled matches per hundred words for each labeling function, then each word."""
        lf_rates, word_rates = self._rates(texts)
        rows, columns = np.nonzero(lf_rates)
        return SparseMatrix(
            np.concatenate([rows, word_rates.rows]),
            np.concatenate([columns, word_rates.columns + len(self.names)]),
            np.log1p(
                100 * np.concatenate([lf_rates[rows, columns], word_rates.values])
            ),
            (len(texts), self.n_features),
        )

    def _rates(self, texts: pa.Array) -> tuple[np.ndarray, SparseMatrix]:
        tokenized = split_words(texts, ALPHANUMERIC_TRANSLATION)
        form_ids = pc.index_in(
            word_forms(tokenized.vocabulary), pa.array(self.words, pa.string())
        )
        rows, columns, counts = count_forms(tokenized, form_ids)
        lengths = tokenized.counts + SMOOTHING_WORDS
        word_rates = SparseMatrix(
            rows, columns, counts / lengths[rows], (len(texts), len(self.words))
        )
        lexicon_rates = [word_rates @ mask for mask in self.membership]
        return (
            np.column_stack([*lexicon_rates, *(self._matches(texts) / lengths)]),
            word_rates,
        )

    def _matches(self, texts: pa.Array) -> np.ndarray:
        """Count matches per pattern and text. A combined regex prefilters the few texts with any match."""
        matches = np.zeros((len(self.patterns), len(texts)))
        combined_regex = "|".join(f"(?:{pattern.regex})" for pattern in self.patterns)
        rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_regex, ignore_case=True)
        )
        for counts, pattern in zip(matches, self.patterns):
            counts[rows] = pc.count_substring_regex(
                texts.take(rows), pattern.regex, ignore_case=True
            )
        return matches
