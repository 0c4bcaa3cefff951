"""Score documents for toxicity based on their abusive clauses.

The grammar is fixed. Labelled documents are used to learn corpus-specific slurs, in any language, and to calibrate how
much evidence makes a document toxic. Without labels, the model uses its seed words and a conservative threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.abuse_grammar import SEED_WORDS, Lexicon
from citydesk.llm.batches import make_text_udf, sanitize_text
from citydesk.llm.minhash import MinHash
from citydesk.llm.tables import Materializer, text_hash, working_tables
from citydesk.session import spread

MAX_EXAMPLES = 10_000
THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 11)
# A learned term must reach this toxic-to-clean frequency ratio, and a log-likelihood ratio unlikely to arise by chance.
_MIN_RATIO, _MIN_SIGNIFICANCE = 20, 12
_PRIOR_VARIANCE = 4
_SLICE_BYTES = 2**22


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon for the grammar, and the logistic coefficients that map a document's evidence to its score."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    intercept: float = -4.0
    slope: float = 2.5

    def evidence(self, text: str | Column = "text") -> Column:
        """Return the maximum clause weight plus the total clause weight per 50 words, each capped at 2."""

        def compute_evidence(texts: pa.Array) -> np.ndarray:
            weights = self.lexicon.clause_weights(texts)
            max_weight, total_weight = np.array(
                [(max(clauses, default=0), sum(clauses)) for clauses in weights]
            ).T
            density = (
                50 * total_weight / (pc.count_substring(texts, " ").to_numpy() + 50)
            )
            return np.minimum(max_weight, 2) + np.minimum(density, 2)

        return make_text_udf(compute_evidence, "double", _SLICE_BYTES)(text)

    def score(self, text: str | Column = "text") -> Column:
        """Return the toxicity probability, based on the text alone. Empty and non-abusive texts score the minimum."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.evidence(text)))


def _learn_lexicon(examples: DataFrame, keep: Materializer) -> Lexicon:
    """Reweight the seed words, and add the words and stems that are strongly overrepresented in toxic documents.

    All qualifying terms are kept, so the lexicon size is bounded only by the limit on training examples.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    word_counts = keep(
        examples.select("toxic", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("total"))
    )
    n_toxic, n_total = word_counts.agg(F.sum("toxic"), F.sum("total")).first()
    if not n_toxic or n_toxic == n_total:
        return Lexicon()

    # A prefix is a stem only if words diverge right after it; otherwise a longer stem or the full word is more precise.
    lengths = F.explode(F.array(*map(F.lit, _STEM_LENGTHS))).alias("n")
    stem_candidates = word_counts.select("*", lengths).filter(
        F.length("word") >= F.col("n")
    )
    next_char = F.ascii(F.expr("substring(word, n + 1, 1)"))
    stems = stem_candidates.groupBy(F.left("word", "n").alias("word")).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("total").alias("total"),
        (F.min(next_char) < F.max(next_char)).alias("stem"),
    )
    terms = word_counts.withColumn("stem", F.lit(False)).unionByName(
        stems.filter("stem")
    )

    base_rate = n_toxic / n_total
    toxic = F.col("toxic")
    clean = F.col("total") - F.col("toxic")
    total = F.col("total")
    significance = sum(
        F.coalesce(n * F.log(n / (total * rate)), F.lit(0))
        for n, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_predictive = (toxic / base_rate >= _MIN_RATIO * clean / (1 - base_rate)) & (
        significance >= _MIN_SIGNIFICANCE
    )
    is_seed = ~F.col("stem") & F.col("word").isin(*SEED_WORDS)

    weights: dict[bool, dict[str, float]] = {False: dict(SEED_WORDS), True: {}}
    for term in sorted(terms.filter(is_predictive | is_seed).collect()):
        # Smooth the toxic fraction with two pseudocounts at the term's prior weight.
        prior_weight = weights[term["stem"]].get(term["word"], 0.5)
        weights[term["stem"]][term["word"]] = (term["toxic"] + 2 * prior_weight) / (
            term["total"] + 2
        )
    return Lexicon(weights[False], weights[True])


def _calibrate(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit the logistic coefficients by MAP estimation, with a Gaussian prior centred on the model's current values."""
    design = np.stack([np.ones_like(evidence), evidence])
    prior = np.array([model.intercept, model.slope])
    coefficients = prior
    # Each step maximizes a quadratic lower bound of the posterior (Jaakkola and Jordan 2000), so it cannot overshoot.
    for _ in range(500):
        logits = np.maximum(np.abs(coefficients @ design), 1e-9)
        curvature = (design * ((_sigmoid(logits) - 0.5) / logits)) @ design.T + np.eye(
            2
        ) / _PRIOR_VARIANCE
        coefficients = np.linalg.solve(
            curvature, design @ (labels - 0.5) + prior / _PRIOR_VARIANCE
        )
    return ToxicityModel(model.lexicon, *coefficients.round(9).tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of their id, and near duplicates among them count
    once. Null labels are ignored, and a document with conflicting labels is treated as toxic. Returns the untrained
    model unless both classes are present.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with working_tables(docs.sparkSession) as materialize:
        # Key texts by their hash, because different texts may share an id.
        texts = materialize(
            labelled.groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("doc_id", text_hash())
        )
        clusters = MinHash().with_classes(texts).groupBy("class_id")
        examples = spread(
            materialize(
                clusters.agg(F.max(F.struct("toxic", "text")).alias("one")).select(
                    "one.*"
                )
            )
        )
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        model = ToxicityModel(_learn_lexicon(examples, materialize))
        scored = examples.select(model.evidence(), "toxic").toArrow()
    return _calibrate(model, scored[0].to_numpy(), scored[1].to_numpy())


def with_toxicity(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1. No shuffle is required."""
    return docs.withColumn("toxicity", model.score())


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``."""
    return docs.filter(model.score() < threshold)
