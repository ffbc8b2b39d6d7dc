"""Scores text toxicity from the clauses matched by a weighted finite-state grammar.

"You are an idiot" scores high; "you are not an idiot" and "they called me an idiot" score low.
A lexicon maps each word to its role in the grammar, and each clause pattern has a weight in
log-odds. The built-in English lexicon and weights need no training. `fit_toxicity_model` learns
insults in any language from labelled documents and refits the weights. Scoring needs no shuffle.
"""

from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.labels import sample_labelled_documents, sigmoid
from reelyard.llm.text import (
    ALPHANUMERIC,
    WordSpans,
    make_byte_table,
    map_texts,
    to_struct_array,
)
from reelyard.llm.transducers import CLAUSE_END_ROLES, GRAMMAR, ROLES, TRIGGER_ROLES
from reelyard.storage.scratch import Scratch, store

# Common English words, grouped by their role in the grammar.
ENGLISH_WORDS_BY_ROLE = {
    "insult": """asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass
        idiot idiotic idiots imbecile imbeciles jackass moron moronic morons scum scumbag stupid""",
    "mild insult": """clown clowns coward cowards disgusting dumb filthy fool fools freak garbage
        jerk jerks liar loser losers pathetic trash ugly useless vermin worthless""",
    "violence": "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle",
    "intent": "deserve deserves go going gonna hope i'd i'll shall should we'll will",
    "target": "y'all you you'll you're your yours yourself yourselves",
    "negation": """ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no
        nobody nor not shouldn't wasn't weren't won't wouldn't""",
    "report": """according alleged called calling calls claimed claims posted quoted reported said
        say saying says shouted tells threatened told tweeted writes wrote yelled""",
}
PUNCTUATION = {"quote": b'"', "pause": b",:()", "stop": b".!?;", "line": b"\n"}

# Log-odds contribution of each clause pattern before training.
PRIOR_WEIGHTS = {
    "aimed insult": 5.0,
    "plain insult": 2.5,
    "reported insult": 0.5,
    "negated insult": 0.0,
    "aimed mild insult": 3.5,
    "plain mild insult": 1.0,
    "reported mild insult": 0.2,
    "negated mild insult": 0.0,
    "aimed threat": 5.0,
    "plain threat": 1.0,
    "reported threat": 0.5,
    "negated threat": 0.0,
}
PRIOR_BIAS = -3.0
PRIOR_VARIANCE = 4.0
NEWTON_STEPS = 30

# Gain: the number of toxic documents a word explains minus the non-toxic documents containing it.
# Lift: how many times more likely the word is in a toxic document than in a non-toxic one.
MIN_GAIN = 2
STRONG_GAIN = 5
MIN_LIFT = 12
INSULTS_PER_DOCUMENT = 3
MAX_LEARNED_TERMS = 20_000

# Regex patterns for typographic punctuation, mapped to their ASCII replacements.
_TYPOGRAPHY_REPLACEMENTS = {
    "’": "'",
    "[“”„«»]": '"',
    "[…。！？]": ".",
    r"[^\x00-\x7F\pL\pM\pN]|\B'|'\B": " ",
}
_WORD_BYTES = make_byte_table(lambda byte: ALPHANUMERIC[byte[0]] or byte == b"'")
_NON_WORD_TO_SPACE = make_byte_table(
    lambda byte: byte[0] if _WORD_BYTES[byte[0]] else ord(" ")
)
_PUNCTUATION_ROLES = make_byte_table(
    lambda byte: sum(
        ROLES.index(role) for role, chars in PUNCTUATION.items() if byte in chars
    )
)
_TOKEN_CLASSES = make_byte_table(
    lambda byte: _PUNCTUATION_ROLES[byte[0]] or _WORD_BYTES[byte[0]]
)
_CLAUSE_TYPE = pa.struct(
    {"pattern": pa.string(), "weight": pa.float64(), "text": pa.string()}
)


def _build_english_lexicon() -> dict[str, str]:
    return {
        word: role
        for role, words in ENGLISH_WORDS_BY_ROLE.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` mapping lowercase words to roles, with pattern weights and a bias in log-odds."""

    lexicon: dict[str, str] = field(default_factory=_build_english_lexicon)
    weights: dict[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    bias: float = PRIOR_BIAS

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct with the toxicity `score` (0 to 1) and the `clauses` that explain it.

        Each matched clause has a `pattern`, a `weight` and its lowercased `text`. The log-odds are
        the bias plus these weights, so null or empty text gets the same score as harmless text.
        """
        arcs = GRAMMAR.arcs(self.weights)
        lexicon_tokens = WordSpans(
            pa.array(list(self.lexicon), pa.string()), _TOKEN_CLASSES
        )
        if (lexicon_tokens.counts != 1).any():
            raise ValueError("every entry of the lexicon must be one word")
        lexicon_hashes = lexicon_tokens.hashes
        bias = self.bias
        lexicon_roles = np.array(
            [*map(ROLES.index, [*self.lexicon.values(), "word"])], np.uint8
        )
        is_trigger = np.array([role in TRIGGER_ROLES for role in ROLES])

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = WordSpans(_normalise_texts(texts), _TOKEN_CLASSES)
            punctuation_roles = np.frombuffer(
                tokens.data.translate(_PUNCTUATION_ROLES), np.uint8
            )
            word_roles = lexicon_roles[
                pd.Index(lexicon_hashes).get_indexer(tokens.hashes)
            ]
            roles = np.maximum(word_roles, punctuation_roles[tokens.starts])
            clauses = [[] for _ in range(len(texts))]
            for text_index in np.flatnonzero(tokens.per_text(is_trigger[roles])):
                clauses[text_index] = _match_clauses(arcs, tokens, roles, text_index)
            log_odds = bias + np.array(
                [sum(clause[1] for clause in matches) for matches in clauses]
            )
            return to_struct_array(
                score=sigmoid(log_odds),
                clauses=pa.array(clauses, pa.list_(_CLAUSE_TYPE)),
            )

        clause_schema = "struct<pattern string, weight double, text string>"
        return map_texts(
            text, score_batch, f"score double, clauses array<{clause_schema}>"
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_documents: int = 50_000,
) -> ToxicityModel:
    """Fine-tune the `start` model on `labels.toxic`, sampling at most `max_documents` documents.

    The fewer labels there are, the less the model changes; with no labels it is unchanged.
    """
    sample = store(
        sample_labelled_documents(documents, labels, "toxic", max_documents),
        toxic=F.count_if("positive"),
        clean=F.count_if(~F.col("positive")),
    )
    model = replace(
        start, lexicon=start.lexicon | _learn_insults(sample, start.lexicon)
    )
    model = _fit_weights(sample.rows, model)
    sample.discard()
    return model


def _normalise_texts(texts: pa.Array) -> pa.Array:
    for pattern, replacement in _TYPOGRAPHY_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return pc.utf8_lower(texts)


def _match_clauses(
    arcs: list, tokens: WordSpans, roles: np.ndarray, text_index: int
) -> list[tuple]:
    """Run the grammar over one text, treating the end of the text as a line break."""
    token_range = slice(tokens.bounds[text_index], tokens.bounds[text_index + 1])
    text_roles = [*roles[token_range].tolist(), ROLES.index("line")]
    end_offsets = [*tokens.ends[token_range].tolist(), tokens.origins[text_index + 1]]
    clause_end_ids = {ROLES.index(role) for role in CLAUSE_END_ROLES}
    state, clause_start, matches = 0, tokens.origins[text_index], []
    for role, end in zip(text_roles, end_offsets):
        state, outputs = arcs[state][role]
        if role in clause_end_ids:
            matches += [
                (*output, tokens.data[clause_start:end].strip()) for output in outputs
            ]
            clause_start = end
    return matches


def _learn_insults(sample: Scratch, lexicon: dict[str, str]) -> dict[str, str]:
    """Learn insults from words that explain toxic documents and are rare in non-toxic ones.

    Words are selected greedily, best first. A document with `INSULTS_PER_DOCUMENT` insults stops
    counting towards new words, so incidental words in a heavily duplicated toxic text are not
    mistaken for insults.
    """

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        encoded = _normalise_texts(texts).cast(pa.large_binary()).to_pylist()
        words = [set(text.translate(_NON_WORD_TO_SPACE).split()) for text in encoded]
        return pa.array(words, pa.list_(pa.string()))

    exploded_word = F.explode(
        map_texts("text", extract_distinct_words, "array<string>")
    ).alias("word")
    toxic_id = F.when(F.col("positive"), F.col("doc_id"))
    odds = F.size("toxic") / (F.col("clean") + 0.5)
    candidates = (
        sample.rows.select(exploded_word, "doc_id", "positive")
        .groupBy("word")
        .agg(
            F.collect_list(toxic_id).alias("toxic"),
            F.count_if(~F.col("positive")).alias("clean"),
        )
        .where(F.size("toxic") - F.col("clean") >= MIN_GAIN)
        .where(odds * sample.figures["clean"] >= MIN_LIFT * sample.figures["toxic"])
        .orderBy(
            ~F.col("word").isin(list(lexicon)), F.col("clean") - F.size("toxic"), "word"
        )
        .limit(MAX_LEARNED_TERMS)
        .toArrow()
    )
    insult_counts, learned = Counter(), {}
    for candidate in zip(*candidates.columns):
        word, toxic_ids, clean_count = (value.as_py() for value in candidate)
        if lexicon.get(word, "insult") not in ("insult", "mild insult"):
            continue
        unexplained_count = sum(
            insult_counts[doc_id] < INSULTS_PER_DOCUMENT for doc_id in toxic_ids
        )
        gain = (len(toxic_ids) if word in lexicon else unexplained_count) - clean_count
        if gain >= MIN_GAIN:
            learned[word] = (
                "insult" if gain >= STRONG_GAIN else lexicon.get(word, "mild insult")
            )
            insult_counts.update(toxic_ids)
    return learned


def _fit_weights(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression on per-document pattern counts, regularised towards the prior."""
    matched = sample.select(
        "positive", model.assess("text")["clauses"]["pattern"].alias("found")
    )
    pattern_counts = [
        F.size("found") - F.size(F.array_remove("found", name))
        for name in model.weights
    ]
    groups = matched.groupBy(F.array(F.lit(1), *pattern_counts).alias("times")).agg(
        F.count("*").alias("documents"), F.count_if("positive").alias("toxic")
    )
    rows = sorted(groups.collect())
    prior = np.array([model.bias, *model.weights.values()])
    features = np.array([row.times for row in rows]).reshape(len(rows), len(prior))
    doc_counts, toxic_counts = (
        np.array([row[name] for row in rows]) for name in ("documents", "toxic")
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = doc_counts @ np.logaddexp(0, log_odds) - toxic_counts @ log_odds
        return log_loss + ((weights - prior) ** 2).sum() / (2 * PRIOR_VARIANCE)

    weights = prior
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (doc_counts * predicted - toxic_counts)
            + (weights - prior) / PRIOR_VARIANCE
        )
        hessian = (features.T * doc_counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)) / PRIOR_VARIANCE, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
    bias, *pattern_weights = weights.tolist()
    return replace(model, weights=dict(zip(model.weights, pattern_weights)), bias=bias)
