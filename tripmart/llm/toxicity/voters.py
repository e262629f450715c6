"""Heuristic labeling functions that vote toxic or abstain. The label model estimates their reliability."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.toxicity.terms import Terms, smoothed_precision

# Common abusive words, by category and language.
WORD_LISTS = {
    "name calling": """bastard buffoon clown coward creep cretin dumbass fool freak idiot idiots imbecile
        jerk liar loser losers moron morons scumbag""".split(),
    "contempt": """brainless despicable disgusting dumb hideous idiotic ignorant incompetent pathetic
        repulsive stupid ugly useless vile worthless""".split(),
    "dehumanising": "cockroaches filth garbage parasite parasites savages scum subhuman trash vermin".split(),
    "profanity": "asshole bitch bullshit crap damn fuck fucked fucker fucking piss shit shitty wanker".split(),
    "violence": "behead exterminate kill lynch murder slaughter stab strangle torture".split(),
    "german abuse": "abschaum arschloch blödmann depp drecksau dummkopf miststück scheiße trottel vollidiot".split(),
    "french abuse": "abruti connard connasse crétin débile enfoiré imbécile merde ordure salaud salope".split(),
    "spanish abuse": "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo tonto".split(),
}

# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "personal attack": r"(?i)\byou(?: are|'re) (?:such an? |an? |so |nothing but )",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy|find) you\b",
    "death wish": r"(?i)\b(?:kill yourself|drop dead|go die|hope you die|rot in hell)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "masked word": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!]ot|m0r[o0]n)",
    "shouting": r"(?:[A-Z]{3,} ){2,}[A-Z]{3,}!",
}

# Minimum term precision on the labeled texts for each tier of the mined lexicon.
MINED_PRECISION_TIERS = {
    "suspect terms": 0.6,
    "likely terms": 0.75,
    "telling terms": 0.9,
    "proven terms": 0.97,
}
# Below the lowest tier, to include terms that reach a tier when one clean text is left out.
MIN_CANDIDATE_PRECISION = 0.5

# One labeling function per lexicon and rule: (minimum distinct terms, minimum fraction of words matched).
MATCH_THRESHOLDS = {"any": (1, 0.0), "several": (3, 0.0), "dense": (2, 0.02)}


@dataclass(frozen=True)
class LabelingFunctions:
    """The full set of labeling functions. ``mined`` is the output of ``mine_lexicon``."""

    mined: pa.Table
    word_lists: Mapping[str, Sequence[str]] = field(default_factory=WORD_LISTS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        lexicons = [*self.word_lists, *MINED_PRECISION_TIERS]
        return [
            *(
                f"{lexicon}: {rule}"
                for lexicon in lexicons
                for rule in MATCH_THRESHOLDS
            ),
            *self.patterns,
        ]

    def vote(self, texts: pa.Array, gold_labels: np.ndarray) -> np.ndarray:
        """Return one row of votes per text. ``gold_labels`` is NaN for texts not used to mine the lexicon.

        Texts used for mining are evaluated with leave-one-out counts to prevent label leakage.
        """
        terms = Terms.of(texts)
        matches = terms.hits(self._lexicon["term"].combine_chunks())
        entries = self._lexicon.take(matches.entry)
        labels = gold_labels[matches.text]
        toxic_counts = np.maximum(entries["toxic"].to_numpy() - (labels == 1), 0)
        clean_counts = np.maximum(entries["clean"].to_numpy() - (labels == 0), 0)
        word_list_masks = [
            pc.is_in(entries["term"], pa.array(words)).to_numpy()
            for words in self.word_lists.values()
        ]
        tier_masks = [
            smoothed_precision(toxic_counts, clean_counts) >= min_precision
            for min_precision in MINED_PRECISION_TIERS.values()
        ]

        votes = []
        for mask in [*word_list_masks, *tier_masks]:
            distinct_counts = np.bincount(matches.text[mask], minlength=len(texts))
            density = np.bincount(
                matches.text[mask], matches.times[mask], len(texts)
            ) / terms.words.lengths.clip(1)
            votes += [
                (distinct_counts >= min_terms) & (density >= min_density)
                for min_terms, min_density in MATCH_THRESHOLDS.values()
            ]
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes)

    @cached_property
    def _lexicon(self) -> pa.Table:
        """The mined lexicon, extended with zero-count entries for any missing word-list terms."""
        missing_words = sorted(
            set().union(*self.word_lists.values()) - set(self.mined["term"].to_pylist())
        )
        zero_count_rows = [
            {"term": word, "toxic": 0.0, "clean": 0.0} for word in missing_words
        ]
        return pa.concat_tables(
            [self.mined, pa.Table.from_pylist(zero_count_rows, self.mined.schema)]
        )
