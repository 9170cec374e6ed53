"""Voters (noisy labeling functions) for toxicity. Each flags a text as toxic or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from cdcmart.llm.text import Words, count_items, text_udf
from cdcmart.scratch import materialize

# Abusive terms in English, by category.
NAME_CALLING = (
    "buffoon clown cretin dimwit dolt dumbass fool halfwit idiot idiots imbecile jerk loser "
    "losers moron morons nitwit"
).split()
CONTEMPT = (
    "brainless despicable disgusting dumb hideous idiotic ignorant pathetic repulsive revolting "
    "stupid ugly useless vile worthless"
).split()
DEHUMANISING = (
    "filth garbage maggot parasite parasites scum scumbag subhuman trash vermin".split()
)
PROFANITY = (
    "asshole bastard bitch bullshit crap fuck fucking prick shit slut whore".split()
)
# Abusive terms in French, German and Spanish.
FOREIGN_ABUSE = (
    "abruti connard crétin débile imbécile ordure salaud "
    "abschaum arschloch depp dummkopf trottel versager vollidiot "
    "asqueroso cabrón escoria estúpido gilipollas idiota imbécil"
).split()

STEM_LETTERS = 5


class TokenizedTexts:
    """A batch of texts, tokenized once and shared by all voters."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.terms = Words.of(texts).terms()
        self.sizes = self.terms.count().clip(1)
        self.stems = _stems(self.terms.vocabulary)
        self.bag = self.terms.bag()


def _stems(terms: pa.Array) -> pa.Array:
    """Truncate each term to `STEM_LETTERS` characters and append a hyphen.

    No term ends with a hyphen, so stems cannot collide with terms. Terms too short to truncate
    get an empty stem.
    """
    has_stem = pc.greater(pc.utf8_length(terms), STEM_LETTERS)
    return pc.if_else(
        has_stem, pc.utf8_replace_slice(terms, STEM_LETTERS, 1 << 30, "-"), ""
    )


@dataclass(frozen=True)
class LexiconVoter:
    """Flags a text if enough of its terms match the lexicon, either exactly or by stem.

    At least `min_distinct` distinct terms and `min_share` of all term occurrences must match.
    """

    name: str
    entries: Sequence[str]
    min_distinct: int = 1
    min_share: float = 0.0

    def assess(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit count and the vote for each text."""
        terms, (text_indices, term_ids, counts) = tokenized.terms, tokenized.bag
        entries = pa.array(self.entries, terms.vocabulary.type)
        in_lexicon = pc.or_(
            pc.is_in(terms.vocabulary, entries), pc.is_in(tokenized.stems, entries)
        )
        matches = np.flatnonzero(in_lexicon.to_numpy(zero_copy_only=False)[term_ids])
        hits = np.bincount(text_indices[matches], counts[matches], terms.text_count)
        distinct_hits = np.bincount(text_indices[matches], minlength=terms.text_count)
        return hits, (distinct_hits >= self.min_distinct) & (
            hits >= self.min_share * tokenized.sizes
        )


@dataclass(frozen=True)
class RegexVoter:
    """Flags a text if a regular expression (RE2 syntax) matches anywhere in it."""

    name: str
    regex: str

    def assess(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        votes = pc.match_substring_regex(tokenized.texts, self.regex).to_numpy(
            zero_copy_only=False
        )
        return votes.astype(float), votes


Voter = LexiconVoter | RegexVoter

_ABUSE = [*NAME_CALLING, *CONTEMPT, *DEHUMANISING, *PROFANITY, *FOREIGN_ABUSE]
_SECOND_PERSON_PREFIX = r"(?i)\byou(?: are|'re)? (?:such |so )?(?:an? )?"
BUILT_IN_VOTERS: Sequence[Voter] = (
    LexiconVoter("name_calling", NAME_CALLING),
    LexiconVoter("contempt", CONTEMPT),
    LexiconVoter("dehumanising", DEHUMANISING),
    LexiconVoter("profanity", PROFANITY),
    LexiconVoter("foreign_abuse", FOREIGN_ABUSE),
    LexiconVoter("varied_abuse", _ABUSE, min_distinct=2),
    LexiconVoter("dense_abuse", _ABUSE, min_share=0.005),
    RegexVoter("personal_attack", _SECOND_PERSON_PREFIX + f"(?:{'|'.join(_ABUSE)})"),
    RegexVoter(
        "threat", r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you\b"
    ),
    RegexVoter(
        "dismissal", r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|screw you)\b"
    ),
    RegexVoter(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)"
    ),
    RegexVoter("shouting", r"[A-Z]{3,} [A-Z]{3,}!{2,}"),
)


def _min_shingle_hash(texts: pa.Array) -> dict:
    """Return each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    text_indices, hashes = Words.of(texts).shingles(5)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return {"family": min_hashes}


def _document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and stems in `texts` with their document frequencies."""
    terms = Words.of(texts).terms()
    forms = [terms, terms.respelled(_stems(terms.vocabulary))]
    counts = np.concatenate(
        [np.bincount(f.bag()[1], minlength=len(f.vocabulary)) for f in forms]
    )
    return (
        pa.concat_arrays([f.vocabulary for f in forms]).filter(counts > 0),
        counts[counts > 0],
    )


def mine_voters(examples: DataFrame, lexicon_size: int = 20_000) -> list[Voter]:
    """Mine lexicon voters from labeled `examples` (`text`, `is_toxic`) in any language.

    A term or stem qualifies if the lower confidence bound on its precision is at least a third of
    the way from the base rate to 1. Texts are deduplicated first; otherwise every word of a heavily
    duplicated text would look predictive. The top `lexicon_size` entries by that bound are kept.
    """
    min_hash = text_udf(_min_shingle_hash, "family bigint")("text")["family"]
    deduplicated = materialize(
        examples.select("*", min_hash.alias("family"))
        .groupBy("family", "is_toxic")
        .agg(F.min("text").alias("text"))
    )
    (base_rate,) = deduplicated.agg(expr("nvl(avg(int(is_toxic)), 0)")).first()
    # Lower bound of the Wilson score interval with z = 2.
    precision = "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / texts) + 1)) / (texts + 4)"
    ranked = (
        count_items(deduplicated, col("text"), col("is_toxic"), _document_frequencies)
        .groupBy("item")
        .agg(expr("sum(IF(group = 'true', n, 0)) AS toxic"), expr("sum(n) AS texts"))
        .selectExpr("item", f"{precision} AS precision")
        .filter(col("precision") >= base_rate + (1 - base_rate) / 3)
        .orderBy(desc("precision"), "item")
        .limit(lexicon_size)
        .collect()
    )
    entries = [row.item for row in ranked]
    high_precision = [
        row.item
        for row in ranked
        if row.precision >= base_rate + (1 - base_rate) * 2 / 3
    ]
    terms = [entry for entry in entries if not entry.endswith("-")]
    return [
        LexiconVoter("mined_term", terms, min_share=0.005),
        LexiconVoter("mined_terms", terms, min_distinct=2, min_share=0.005),
        LexiconVoter("mined_cue", entries, min_share=0.005),
        LexiconVoter("dense_mined_cues", entries, min_distinct=2, min_share=0.01),
        LexiconVoter("sure_cue", high_precision, min_share=0.0025),
        LexiconVoter("sure_cues", high_precision, min_distinct=3),
    ]
